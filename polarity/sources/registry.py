"""Registry tables kept as Parquet folders.

A state table is rewritten as a new numbered version on every upsert, so a
reader never sees a half-written table and re-applying a batch writes the same
version again.  Packages are appended by a single writer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of a state table, or None when there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(path, f"v={versions[-1]}"))


def upsert_state(spark: SparkSession, updates: DataFrame, path: str, keys, version: int | None = None) -> DataFrame:
    """Replace the rows of ``updates``' keys in the state table at ``path`` and
    write the result as version ``version`` (default: latest + 1).  The base is
    the latest complete version below it, so replaying a version rewrites the
    same result."""
    versions = _versions(spark, path)
    number = version if version is not None else (versions[-1] + 1 if versions else 0)
    below = [v for v in versions if v < number]
    current = spark.read.parquet(os.path.join(path, f"v={below[-1]}")) if below else None
    merged = updates if current is None else \
        current.join(updates.select(*keys), on=list(keys), how="left_anti").unionByName(updates)
    target = os.path.join(path, f"v={number}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def append_packages(packages: DataFrame, path: str) -> None:
    """Append newly registered packages (with their reports) to the registry."""
    packages.withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_packages(spark: SparkSession, path: str) -> DataFrame | None:
    """Packages appended so far, or None when the registry table does not exist yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(path)
