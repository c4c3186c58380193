"""Net legal-event score per cohort application, maintained while events arrive as a stream.

Events are read with Structured Streaming, joined to the static cohort and code list
(stream-static joins), and aggregated per application in Spark's state store: the running sum,
the number of scored events and the number of events. The score is null while any joined
event is unscored, exactly as in the batch job.

Each micro-batch's updated rows go to their own folder, completed with a marker, so a batch
replayed after a failure overwrites nothing and is never counted twice; the streaming
checkpoint holds the offsets and the state, so a restarted query resumes where it stopped. The
current table is the latest row of each application over all completed batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.expressions import impact_score
from claimlens.plans.study import Study
from claimlens.session import fresh_folder
from claimlens.sources.schemas import LEGAL_EVENTS
from claimlens.sources.sinks import completed_attempt, write_stage


def score_updates(events: DataFrame, cohort: DataFrame, codes: DataFrame) -> DataFrame:
    """Streaming aggregate of the net score per application from an event stream."""
    details = (
        events.select("appln_id", "lec_id")
        .join(cohort.select("appln_id"), "appln_id", "inner")
        .join(codes.select("lec_id", impact_score("impact").alias("impact_num")), "lec_id", "inner")
    )
    return details.groupBy("appln_id").agg(
        F.sum("impact_num").cast("long").alias("score_sum"),
        F.count("impact_num").alias("scored"),
        F.count(F.lit(1)).alias("events"),
    )


def _batch_writer(out_folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stage_dir = f"{out_folder}/batch={batch_id:012d}"
        if completed_attempt(batch.sparkSession, stage_dir) is not None:
            return
        write_stage(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), stage_dir)

    return write


def run_legal_score_stream(
    study: Study,
    events_path: str,
    out_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Process all events available under ``events_path`` and stop (restartable)."""
    spark = study.spark
    reader = spark.readStream.schema(LEGAL_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    events = reader.parquet(events_path)
    # Every micro-batch joins the static side again; pinning the cohort makes that a read of
    # the small checkpointed cohort instead of a new class match over the classifications.
    cohort = study.pinned_cohort().cohort.select("appln_id")
    updates = score_updates(events, cohort, study.sources.legal_codes)
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_folder))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_scores(spark: SparkSession, out_folder: str) -> DataFrame:
    """The latest score of each application over all completed micro-batches."""
    try:
        batches = spark.read.json(f"{out_folder}/batch=*/_stage_complete").select("attempt")
        paths = [r["attempt"] for r in batches.collect()]
    except AnalysisException:  # no batch has been written
        paths = []
    if not paths:
        return spark.createDataFrame([], "appln_id bigint, legal_sum_impact bigint")
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy("appln_id").agg(
        F.max_by(F.struct("score_sum", "scored", "events"), "batch_id").alias("s")
    )
    return latest.select(
        "appln_id",
        F.when(F.col("s.scored") == F.col("s.events"), F.col("s.score_sum")).cast("long").alias("legal_sum_impact"),
    )


def legal_score_stream(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream the source folder's legal events through the scorer and return the scores."""
    study = Study.from_folder(spark, source_folder)
    run = fresh_folder(spark, "legal-stream")
    run_legal_score_stream(
        study,
        # As a pattern, the path may name one file or a folder of part files.
        f"{source_folder.rstrip('/')}/legal_events.parque[t]",
        f"{run}/scores",
        f"{run}/checkpoint",
    )
    return current_scores(spark, f"{run}/scores")
