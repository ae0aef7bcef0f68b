"""Score files as they arrive.

Input files hold scoring lines (``file_key, line_no, line, file_modified``) and
are picked up oldest first.  Scoring is row-local, so the stream needs no
state; the file sink's commit log makes output exactly-once across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators import runs as R
from polarity.operators import scoring as S

LINE_SCHEMA = "file_key string, line_no int, line string, file_modified timestamp"


def read_lines_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None,
                      clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Stream of scoring lines from Parquet files under ``src``.  With
    ``clean_source`` ('archive' or 'delete') Spark itself moves or removes
    input files once their batch is committed."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    return reader.parquet(src)


def score_stream(spark: SparkSession, src: str, dst: str, checkpoint: str, model: S.HashedTokenScorer | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 clean_source: str | None = None, archive_dir: str | None = None) -> StreamingQuery:
    """Score each arriving file with a fixed model into a Parquet folder
    partitioned by output file (``<input name>.out``).  Finished input files
    stay, or with ``clean_source="archive"`` move to ``archive_dir``."""
    model = model or S.HashedTokenScorer()
    lines = read_lines_stream(spark, src, max_files_per_trigger, clean_source, archive_dir)
    scored = S.score_lines(lines, model).withColumn(
        "output_file", F.concat(F.substring_index("file_key", "/", -1), F.lit(".out")))
    writer = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("output_file").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(dst)


def read_scored(spark: SparkSession, dst: str) -> DataFrame:
    """Committed output of ``score_stream`` (the sink's log hides partial writes)."""
    return spark.read.parquet(dst).select("file_key", "line_no", "logits", "prediction")


# ------------------------------------------------------------ approved model

def status_intervals(events: DataFrame, group: str) -> DataFrame:
    """Per version of ``group``: time intervals [start, end) of each status,
    with the version's first event time.  The registry is small, so the window
    over each version's few events is cheap."""
    ev = R.distinct_registry_events(events).filter(F.col("model_group") == group)
    w = Window.partitionBy("version").orderBy("event_time", "event_id")
    return (ev.withColumn("end", F.lead("event_time").over(w))
            .withColumn("registered_at", F.min("event_time").over(Window.partitionBy("version")))
            .select("version", "status", F.col("event_time").alias("start"), "end", "registered_at"))


def approved_at(files: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each ``file_key, file_modified``: the version Approved at that time
    whose first event is latest, ties to the higher version (null if none)."""
    approved = intervals.filter(F.col("status") == "Approved")
    cond = (F.col("file_modified") >= F.col("start")) & (F.col("end").isNull() | (F.col("file_modified") < F.col("end")))
    matched = files.join(F.broadcast(approved), cond, "left")
    return matched.groupBy("file_key").agg(
        F.max(F.when(F.col("version").isNotNull(), F.struct("registered_at", "version")))["version"]
        .alias("model_version"))


def score_batch_approved(batch: DataFrame, events: DataFrame, group: str, model: S.HashedTokenScorer,
                         dst: str, errors_dst: str, batch_id: int) -> None:
    """One micro-batch: resolve the serving version of each file, score lines
    of served files, record lines of unserved files as errors.  Outputs are
    written under ``batch_id=<n>`` and overwritten on replay (idempotent)."""
    # The registry's intervals (one row per event of the group) and the
    # micro-batch are each read by several actions below, so both are cached
    # for the duration of the batch.
    intervals = status_intervals(events, group).cache()
    batch = batch.cache()
    try:
        if intervals.filter(F.col("status") == "Approved").limit(1).count() == 0:
            raise LookupError(f"model group {group!r} has no approved version")
        files = batch.select("file_key", "file_modified").distinct()
        served = approved_at(files, intervals)
        lines = batch.join(served, on="file_key", how="left")
        ok = S.score_lines(lines.filter(F.col("model_version").isNotNull()), model, keep=["model_version"])
        ok.select("file_key", "line_no", "model_version", "logits", "prediction") \
            .write.mode("overwrite").parquet(os.path.join(dst, f"batch_id={batch_id}"))
        (lines.filter(F.col("model_version").isNull())
         .select("file_key", "line_no", F.lit("no approved model version").alias("error"))
         .write.mode("overwrite").parquet(os.path.join(errors_dst, f"batch_id={batch_id}")))
    finally:
        batch.unpersist()
        intervals.unpersist()


def score_stream_approved(spark: SparkSession, src: str, read_events: Callable[[], DataFrame], group: str, dst: str,
                          errors_dst: str, checkpoint: str, model: S.HashedTokenScorer | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving files with the version of ``group`` approved when each
    file arrived.  ``read_events`` opens the registry feed anew in every
    micro-batch, so new approvals take effect on the next batch."""
    model = model or S.HashedTokenScorer()
    lines = read_lines_stream(spark, src, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        score_batch_approved(batch, read_events(), group, model, dst, errors_dst, batch_id)

    return (lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
