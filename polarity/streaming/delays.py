"""How long arriving files wait for their scores, from storage notifications.

The stream keeps the earliest delivery of every message as its state.  When that
changes, the message's records are written again, and reading takes the latest
ones, so order, lateness and repeats of deliveries don't matter in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators import files as FE
from polarity.sources.ledger import latest_rows, write_batch
from polarity.streaming.events import EVENT_SCHEMA

MESSAGE_SCHEMA = (f"event_id long, received_at timestamp, parsed struct<{FE.NOTIFICATION_SCHEMA}>, problem string")


def earliest_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery received first (ties: the smaller payload, null last)."""
    earliest = F.min(F.struct("received_at", F.col("payload").isNull().alias("empty"), "payload"))
    return events.groupBy("event_id").agg(earliest.alias("first")).select("event_id", "first.received_at", "first.payload")


def notification_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages whose earliest delivery is new or has changed."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return earliest_deliveries(reader.parquet(src))


def scoring_delays_stream(spark: SparkSession, src: str, dst: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the notifications under ``src``; ``scoring_delays`` and ``unusable_messages`` read the result."""
    def each(changed: DataFrame, batch_id: int) -> None:
        write_batch(FE.with_parsed(changed).drop("payload"), dst, batch_id)

    writer = notification_stream(spark, src, max_files_per_trigger).writeStream.outputMode("update").foreachBatch(each)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _messages(spark: SparkSession, dst: str) -> DataFrame:
    return latest_rows(spark, dst, MESSAGE_SCHEMA, ["event_id"])


def scoring_delays(spark: SparkSession, dst: str) -> DataFrame:
    """Every arrival with the time of its scores; both times of an unscored one are null."""
    return FE.scoring_delays(FE.flatten_records(_messages(spark, dst)))


def unusable_messages(spark: SparkSession, dst: str) -> DataFrame:
    """``event_id, received_at, problem`` of messages without readable records."""
    return _messages(spark, dst).where("problem is not null").select("event_id", "received_at", "problem")
