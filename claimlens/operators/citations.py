"""Citation graph around the cohort: edges one hop each way, dating, lags and counts.

Scale notes. The citation table is the largest source, and cited id 0 (literature rows) is
one hot key holding a tenth of it. Forward edges drop that key before any shuffle, since no
publication has id 0. Backward edges are selected on the citing id, which is not skewed. All
per-patent counts are aggregations with map-side partial aggregation, so heavily cited
publications are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT


def backward_citation_edges(citations: DataFrame, cohort: DataFrame) -> DataFrame:
    """Citation rows made by cohort publications, literature rows and repeats kept."""
    return citations.join(cohort.select("pat_publn_id"), "pat_publn_id", "left_semi").select(
        citations.columns
    )


def forward_citation_edges(citations: DataFrame, cohort: DataFrame) -> DataFrame:
    """Citation rows received by cohort publications from any office or technology."""
    targets = cohort.select(F.col("pat_publn_id").alias("cited_pat_publn_id"))
    return (
        citations.filter(F.col("cited_pat_publn_id") != 0)
        .join(targets, "cited_pat_publn_id", "left_semi")
        .select(citations.columns)
    )


# Largest cohort whose ids are broadcast for the one-pass split of the citation table: about
# 50 MB as a hashed relation on every executor.
COHORT_BROADCAST_MAX_ROWS = 2_000_000


def cohort_citation_edges(citations: DataFrame, cohort: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Backward and forward edges of the cohort from one pass over the citation table.

    The citation table is the largest source; selecting the two directions separately scans it
    twice. When the cohort's ids are proven to fit the broadcast bound, each citation row is
    looked up in them twice (citing and cited id) with broadcast hash joins, rows touching the
    cohort either way are kept, written once to the checkpoint folder and split. Returns None
    beyond the bound, where the two semi-joins of ``backward_citation_edges`` and
    ``forward_citation_edges`` remain the plan. The rows equal theirs: repeats and literature
    rows kept backward, cited id 0 never forward.
    """
    from claimlens.operators.lookups import within_bound

    ids = cohort.select("pat_publn_id").distinct()
    if not within_bound(ids, COHORT_BROADCAST_MAX_ROWS):
        return None
    made = F.broadcast(ids.select("pat_publn_id", F.lit(True).alias("_made")))
    received = F.broadcast(
        ids.select(F.col("pat_publn_id").alias("cited_pat_publn_id"), F.lit(True).alias("_received"))
    )
    touching = (
        citations.join(made, "pat_publn_id", "left")
        .join(received, "cited_pat_publn_id", "left")
        .select(
            *citations.columns,
            F.col("_made").isNotNull().alias("_made"),
            (F.col("_received").isNotNull() & (F.col("cited_pat_publn_id") != 0)).alias("_received"),
        )
        .filter(F.col("_made") | F.col("_received"))
        .checkpoint(eager=True)
    )
    backward = touching.filter(F.col("_made")).select(citations.columns)
    forward = touching.filter(F.col("_received")).select(citations.columns)
    return backward, forward


def dated_citations(
    edges: DataFrame,
    publications: DataFrame,
    applications: DataFrame,
    cited_publications: DataFrame | None = None,
) -> DataFrame:
    """Resolve both ends of each edge to an application and its filing date.

    The stored ``cited_appln_id`` is never used: both ends go through the publication table.
    All joins are inner, so an edge with an unresolvable end drops out. Callers that know the
    cited ends all lie in a small set (the cohort, for forward edges) pass it as
    ``cited_publications`` so the cited side never touches the full publication table.
    """
    cited_pubs = publications if cited_publications is None else cited_publications
    citing = publications.select(
        F.col("pat_publn_id").alias("citing_publn_id"),
        F.col("appln_id").alias("citing_appln_id"),
    )
    citing_date = applications.select(
        F.col("appln_id").alias("citing_appln_id"),
        F.col("appln_filing_date").alias("citing_appln_filing_date"),
    )
    cited = cited_pubs.select(
        F.col("pat_publn_id").alias("cited_pat_publn_id"),
        F.col("appln_id").alias("cited_pat_appln_id"),
    )
    cited_date = applications.select(
        F.col("appln_id").alias("cited_pat_appln_id"),
        F.col("appln_filing_date").alias("cited_appln_filing_date"),
    )
    cited_dated = cited.join(cited_date, "cited_pat_appln_id", "inner")
    return (
        edges.select(
            F.col("pat_publn_id").alias("citing_publn_id"),
            "cited_pat_publn_id",
        )
        .join(citing, "citing_publn_id", "inner")
        .join(citing_date, "citing_appln_id", "inner")
        .join(cited_dated, "cited_pat_publn_id", "inner")
        .select(
            "citing_publn_id",
            "citing_appln_id",
            "cited_pat_publn_id",
            "cited_pat_appln_id",
            "citing_appln_filing_date",
            "cited_appln_filing_date",
        )
    )


def drop_sentinel_dates(
    dated: DataFrame,
    column: str = "citing_appln_filing_date",
    sentinel=DEFAULT.sentinel_date,
) -> DataFrame:
    """Remove rows whose date in ``column`` is the unknown-date sentinel."""
    return dated.filter(F.col(column) != F.lit(sentinel))


def citation_lags(dated: DataFrame, sentinel=DEFAULT.sentinel_date) -> DataFrame:
    """Signed days from the cited to the citing filing date, citing sentinel removed.

    A sentinel on the cited side is kept and gives a large negative lag.
    """
    return drop_sentinel_dates(dated, "citing_appln_filing_date", sentinel).select(
        "citing_publn_id",
        "cited_pat_publn_id",
        F.datediff("citing_appln_filing_date", "cited_appln_filing_date").alias("lag_days"),
    )


def citation_window(
    lags: DataFrame, max_days: int = DEFAULT.citation_window_days, min_days: int | None = None
) -> DataFrame:
    """Citing-cited pairs with a lag strictly under ``max_days`` and, if given, of at least
    ``min_days``; 0 leaves out citations by earlier filings."""
    within = F.col("lag_days") < max_days
    return lags.filter(within if min_days is None else within & (F.col("lag_days") >= min_days))


def forward_citation_count(
    lags: DataFrame, max_days: int = DEFAULT.citation_window_days
) -> DataFrame:
    """``fwd_cit``: windowed citation rows per cited publication, repeats included."""
    return (
        citation_window(lags, max_days)
        .groupBy(F.col("cited_pat_publn_id").alias("pat_publn_id"))
        .agg(F.count(F.lit(1)).alias("fwd_cit"))
    )


def forward_citations_by_window(
    cohort: DataFrame, lags: DataFrame, windows: Sequence[int] = DEFAULT.sensitivity_windows
) -> DataFrame:
    """``fwd_cit`` of every cohort patent under several windows, zero where none qualifies.

    One aggregation computes all windows at once; the cohort keys are then attached with a
    left join and the result is unpivoted to one row per patent and window.
    """
    windows = list(windows)
    counts = lags.groupBy(F.col("cited_pat_publn_id").alias("pat_publn_id")).agg(
        *[F.count_if(F.col("lag_days") < w).alias(f"w{i}") for i, w in enumerate(windows)]
    )
    wide = cohort.select("pat_publn_id").join(counts, "pat_publn_id", "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(w).cast("int").alias("max_days"),
                F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("long").alias("fwd_cit"),
            )
            for i, w in enumerate(windows)
        ]
    )
    return wide.select("pat_publn_id", F.inline(rows))


def backward_citation_count(edges: DataFrame) -> DataFrame:
    """``bck_cit``: distinct cited ids over all rows; literature rows add the one value 0."""
    return edges.groupBy("pat_publn_id").agg(
        F.count_distinct("cited_pat_publn_id").alias("bck_cit")
    )


def backward_patent_citation_count(edges: DataFrame) -> DataFrame:
    """Distinct cited publications over patent citation rows only."""
    return (
        edges.filter(F.col("pat_citn_seq_nr") != 0)
        .groupBy("pat_publn_id")
        .agg(F.count_distinct("cited_pat_publn_id").alias("bck_pat_cit"))
    )


def science_citation_count(edges: DataFrame) -> DataFrame:
    """``sci_cit``: distinct non-patent literature items over literature rows."""
    return (
        edges.filter(F.col("npl_citn_seq_nr") != 0)
        .groupBy("pat_publn_id")
        .agg(F.count_distinct("npl_publn_id").alias("sci_cit"))
    )


# Citation columns that the analysis table's indicators are counted from, in either direction.
INDICATOR_COLUMNS = ("pat_publn_id", "cited_pat_publn_id", "npl_publn_id", "npl_citn_seq_nr")


def backward_indicators(edges: DataFrame) -> DataFrame:
    """``bck_cit`` and ``sci_cit`` from one pass over the backward edges.

    A patent with no literature row gets ``sci_cit`` 0 here instead of no row, which is what
    the analysis table needs after its zero fill.
    """
    npl = F.when(F.col("npl_citn_seq_nr") != 0, F.col("npl_publn_id"))
    return edges.groupBy("pat_publn_id").agg(
        F.count_distinct("cited_pat_publn_id").alias("bck_cit"),
        F.count_distinct(npl).alias("sci_cit"),
    )


def citing_publication_counts(citations: DataFrame) -> DataFrame:
    """Distinct citing publications per cited patent publication, exactly.

    Two aggregations: the (cited, citing) pairs are deduplicated first, shuffled on both ids so
    a heavily cited publication spreads over many tasks, then counted per cited id with a
    map-side partial count. A distinct-count sketch would keep a register array per cited id
    in every task, larger than the few pairs most publications have, and could not bound the
    error of every one of millions of estimates. The count is at least 1 per cited id.
    """
    pairs = (
        citations.filter(F.col("cited_pat_publn_id") != 0)
        .select("cited_pat_publn_id", "pat_publn_id")
        .distinct()
    )
    return pairs.groupBy("cited_pat_publn_id").agg(
        F.greatest(F.lit(1).cast("long"), F.count("pat_publn_id").cast("long")).alias("citers")
    )

# Days per year used to put citation lags into whole-year bins.
DAYS_PER_YEAR = 365.25


def lag_distribution(lags: DataFrame, cohort: DataFrame) -> DataFrame:
    """Yearly histogram of forward-citation lags: citations, those to litigated patents,
    share and cumulative share per whole lag year (floor of days / 365.25).

    The lags are first counted per cited patent and lag year with a map-side partial count, so
    only one row per patent and year meets the cohort's litigation flags. The histogram has one
    row per distinct lag year, a number bounded by the span of filing dates, so the cumulative
    share is a running sum over that small table.
    """
    per_patent = lags.groupBy(
        "cited_pat_publn_id",
        F.floor(F.col("lag_days") / F.lit(DAYS_PER_YEAR)).cast("int").alias("lag_year"),
    ).agg(F.count(F.lit(1)).alias("n"))
    flags = cohort.select(F.col("pat_publn_id").alias("cited_pat_publn_id"), "litigated")
    hist = (
        per_patent.join(flags, "cited_pat_publn_id", "left")
        .groupBy("lag_year")
        .agg(
            F.sum("n").alias("citations"),
            F.sum(F.when(F.col("litigated") == 1, F.col("n")).otherwise(0)).alias("litigated_citations"),
        )
    )
    total = F.sum("citations").over(Window.partitionBy())
    running = F.sum("citations").over(
        Window.orderBy("lag_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hist.select(
        "lag_year",
        F.col("citations").cast("long").alias("citations"),
        F.col("litigated_citations").cast("long").alias("litigated_citations"),
        (F.col("citations") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )
