"""Corpus preparation for language-model training: filters, deduplication, packing, scoring.

Every operator takes and returns DataFrames; ``queries`` applies each one to the tables of a
folder. Nothing outside this package imports it.
"""
