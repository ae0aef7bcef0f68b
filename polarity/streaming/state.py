"""Streaming summaries that are read as current-state tables.

A micro-batch only adds what it changed; reading merges these rows.  A replayed
micro-batch writes the same rows again, so a restart never counts an event twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators import runs as R
from polarity.sources.ledger import latest_rows, read_batches, write_batch

REGISTRY_EVENT_SCHEMA = ("event_id long, model_group string, version int, run_id string, "
                         "event_time timestamp, status string, model_path string")
REGISTRY_STATE_SCHEMA = ("model_group string, version int, run_id string, model_path string, registered_at timestamp, "
                         "status string, status_at timestamp, events long")
REGISTRY_KEYS = ["model_group", "version"]
LOG_SCHEMA = "run_id string, log_stream string, ts timestamp, line string, ingested_at timestamp"
SUMMARY_SCHEMA = ("run_id string, metric_name string, last_ts timestamp, last_value double, "
                  "min_value double, max_value double, count long")


def _source(spark: SparkSession, schema: str, src: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(src)


def registry_status_stream(spark: SparkSession, src: str, state_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Registry change feed to the current state per (group, version).  Events
    are deduplicated by id (the feed is small and late events must count, so
    the id state is kept without a watermark) and placed by event time."""
    events = _source(spark, REGISTRY_EVENT_SCHEMA, src, max_files_per_trigger)
    events = events.dropDuplicates(["event_id"]).withColumn("status", R.canonical_status("status"))
    return (R.state_from_events(events).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: write_batch(changed, state_path, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_registry(spark: SparkSession, state_path: str) -> DataFrame:
    """The state that ``registry_status_stream`` has reached."""
    return latest_rows(spark, state_path, REGISTRY_STATE_SCHEMA, REGISTRY_KEYS)


def training_metrics_stream(spark: SparkSession, src: str, state_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job logs to the latest value, range and count per (run, metric).

    Lines count once however often they are delivered and however late they
    come: the lines that hold metrics are stored, and new ones are compared with
    those of the same ingestion times.  Each micro-batch adds a summary of its
    own new lines."""
    lines_path, summaries_path = (os.path.join(state_path, name) for name in ("lines", "summaries"))
    definitions = R.default_definitions()
    holds_metric = F.col("line").rlike("|".join(f"(?:{pattern})" for _, pattern in definitions))

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = R.distinct_log_rows(batch.where(holds_metric)).persist()
        first, last = lines.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        earlier = read_batches(session, lines_path, LOG_SCHEMA, before=batch_id).where(
            F.col("ingested_at").between(first, last) | F.col("ingested_at").isNull())
        same = [lines[c].eqNullSafe(earlier[c]) for c in lines.columns]
        write_batch(lines.join(earlier, same, "left_anti"), lines_path, batch_id)
        lines.unpersist()
        new = read_batches(session, lines_path, LOG_SCHEMA).where(F.col("batch_id") == batch_id)
        summary = R.extract_metrics(new, definitions, dedupe=False).groupBy("run_id", "metric_name").agg(
            F.max("ts").alias("last_ts"), R.latest_value().alias("last_value"), F.min("value").alias("min_value"),
            F.max("value").alias("max_value"), F.count(F.lit(1)).alias("count"))
        write_batch(summary, summaries_path, batch_id)

    return (_source(spark, LOG_SCHEMA, src, max_files_per_trigger).writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_metrics(spark: SparkSession, state_path: str) -> DataFrame:
    """The summaries of all micro-batches of ``training_metrics_stream``, merged."""
    return read_batches(spark, os.path.join(state_path, "summaries"), SUMMARY_SCHEMA).groupBy("run_id", "metric_name").agg(
        F.max("last_ts").alias("last_ts"), R.latest_value("last_ts", "last_value").alias("last_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("count").alias("count"))
