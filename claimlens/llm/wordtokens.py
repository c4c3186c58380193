"""Token ids of whole texts from a word-level BPE tokenizer, encoding each distinct part once.

The tokenizer drops white space and splits words into parts before it merges, so a text's ids
are the ids of its parts in order. Texts repeat most parts; only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex

from claimlens.llm.textwords import Words, split_words, word_hashes

#: How the tokenizer splits a word into parts after lower-casing it.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: White space outside ASCII begins with these bytes of UTF-8, as some other characters do.
SPACE_HEADS = (0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380)
#: Words and parts remembered at most, which bounds a worker's memory.
KNOWN = 400_000
END = "</w>"


def odd_words(words: Words) -> np.ndarray:
    """Which words go to the tokenizer whole: special tokens, control characters or white space
    outside ASCII may hide in them."""
    data = words.data
    pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
    odd = (data >= 0x1C) & (data <= 0x1F)
    for pair in (0x3C7C, *SPACE_HEADS):  # the first is <|
        odd[:-1] |= pairs == pair
    out = np.zeros(len(words.starts), bool)
    at = np.flatnonzero(odd)
    if len(words.starts):
        out[np.maximum(np.searchsorted(words.starts, at, "right") - 1, 0)] = True
    return out


class _Table:
    """Names mapped to runs of ids in one flat array."""

    def __init__(self) -> None:
        self.index: dict[object, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def add(self, names: list, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.index.update(zip(names, range(len(self.index), len(self.index) + len(names)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def ids(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the rows one after another, and how many each row has."""
        first = self.starts[rows]
        lengths = self.starts[rows + 1] - first
        shift = np.repeat(first - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if len(rows) else first
        return self.flat[shift + np.arange(len(shift))], lengths


class WordTokenizer:
    """Encodes many texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(END)]] = True
        self.words, self.parts = _Table(), _Table()

    def _learn_parts(self, parts: list[str]) -> None:
        for at in range(0, len(parts), 20_000):
            chunk = parts[at : at + 20_000]
            texts = [" ".join(chunk[i : i + 200]) for i in range(0, len(chunk), 200)]
            found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            flat = np.concatenate(found)
            stops = np.flatnonzero(self.ends[flat]) + 1
            if len(stops) != len(chunk):  # a part that does not end as parts do: ask for each alone
                found = [np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, np.int32) for p in chunk]
                flat, stops = np.concatenate(found), np.cumsum([len(f) for f in found])
            self.parts.add(chunk, flat, np.diff(stops, prepend=0))

    def _learn_words(self, words: list[bytes], odd: set[bytes]) -> None:
        whole = [w for w in words if w in odd] if odd else []
        for word in whole:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.int32)
            self.words.add([word], ids, np.array([len(ids)]))
        words = [w for w in words if w not in odd] if odd else words
        if not words:
            return
        # Normalizing lower-cases ASCII words and nothing else.
        ascii_, other = [w for w in words if w.isascii()], [w for w in words if not w.isascii()]
        words, plain = ascii_ + other, b" ".join(ascii_).lower().decode().split(" ") if ascii_ else []
        if other:
            plain += self.tokenizer.normalizer.normalize_str(b" ".join(other).decode()).split(" ")
        split = [[w] if w.isalpha() else PARTS.findall(w) for w in plain]
        flat = [p for parts in split for p in parts]
        if len(self.parts.index) > KNOWN:
            self.parts = _Table()
        known = self.parts.index
        new = [p for p in dict.fromkeys(flat) if p not in known]
        if new:
            self._learn_parts(new)
        rows = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        ids, lengths = self.parts.ids(rows)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        sums = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        self.words.add(words, ids, sums[edges[1:]] - sums[edges[:-1]])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts one after another, and where each text's ids begin."""
        words = split_words(data, offsets)
        _, first, back = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        raw = words.data.tobytes()
        distinct = [raw[x:y] for x, y in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        if len(self.words.index) > KNOWN:
            self.words = _Table()
        new = [w for w in distinct if w not in self.words.index]
        if new:
            odd = odd_words(words)[first]
            self._learn_words(new, {distinct[i] for i in np.flatnonzero(odd).tolist()})
        rows = np.fromiter(map(self.words.index.__getitem__, distinct), np.int64, len(distinct))
        ids, lengths = self.words.ids(rows[back])
        return ids, np.concatenate([[0], np.cumsum(lengths)])[words.first]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, with what it has learned from earlier tasks."""
    return WordTokenizer(path)
