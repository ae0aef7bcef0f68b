"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.session import ensure_checkpoint_dir


def new_folder(spark, job: str) -> str:
    """A new folder under the shared checkpoint folder, which all executors reach."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


#: Texts that Python gets at once: whole documents, of which Spark's 10,000 take some
#: hundred MB in each task, in Spark and in Python.
BATCH_TEXTS = 1000


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in batches of at most ``BATCH_TEXTS``."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if 0 < int(before) <= BATCH_TEXTS:
        yield
        return
    spark.conf.set(setting, str(BATCH_TEXTS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later uses don't repeat the work, also when executors are lost.
    """
    path = new_folder(df.sparkSession, "stage")
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column with exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


#: Rows of a few numbers each that a broadcast may hold (about 16 MB).
BROADCAST_ROWS = 1_000_000


def broadcast_small(keys: DataFrame) -> DataFrame:
    """A written table of numeric keys, marked for broadcast if a count shows that it is small."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def join_small(df: DataFrame, keys: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a table of numeric keys, written first: broadcast if it is small, else shuffled."""
    return df.join(broadcast_small(cut_lineage(keys)), on, how)
