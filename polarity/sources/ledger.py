"""Tables that a stream adds to, with one folder per micro-batch.

A replayed micro-batch writes its own folder again, so nothing is counted twice,
and no earlier row is ever rewritten.  Where rows have keys, the one of the latest
micro-batch counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.sources.tables import read_if_exists


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows with their ``batch_id``, or those of micro-batches before a given one."""
    rows = read_if_exists(spark, path, f"{schema}, batch_id long")
    if rows is None:
        rows = spark.createDataFrame([], f"{schema}, batch_id long")
    return rows if before is None else rows.where(F.col("batch_id") < before)


def latest_rows(spark: SparkSession, path: str, schema: str, keys) -> DataFrame:
    """The latest row of every key."""
    rows = read_batches(spark, path, schema)
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*").select(*[c for c in rows.columns if c != "batch_id"])
