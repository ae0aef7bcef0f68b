"""Text files with given names, which Spark's own writers don't offer.

Lines are first written by Spark into a folder of their own, one part per file, and
then every part is moved to its final name.  The parts of a failed task never
leave that folder, and a move is atomic, so a file under its final name is always
complete.  The driver only handles names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Moves that run at the same time; each waits for the file system.
MOVES_AT_ONCE = 16


class Store:
    """Files under a root folder of any file system that Spark reaches, by their keys."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, key: str):
        return self._path(self._path(self.root), key)

    def exists(self, key: str) -> bool:
        return self._fs.exists(self._at(key))

    def path_to_read(self, key: str) -> str:
        """The file's path with all pattern characters escaped, as Spark's readers need it."""
        return "".join("\\" + c if c in "\\{}[]*?" else c for c in f"{self.root}/{key}")

    def parts(self, key: str) -> list[str]:
        """Names of the data files in a folder that Spark wrote; none if there is no such folder."""
        if not self.exists(key):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(self._at(key)))
        return sorted(name for name in names if name.startswith("part-"))

    def move(self, key: str, new_key: str) -> None:
        """Give a file another key.  A file that has this key already is complete, and stays."""
        target = self._at(new_key)
        if not self._fs.exists(target):
            self._fs.mkdirs(target.getParent())
            if not self._fs.rename(self._at(key), target) and not self._fs.exists(target):
                raise OSError(f"cannot move {key!r} to {new_key!r}")

    def create_empty(self, key: str) -> None:
        if not self.exists(key):
            self._fs.mkdirs(self._at(key).getParent())
            self._fs.createNewFile(self._at(key))

    def remove_own_folder(self, key: str) -> None:
        self._fs.delete(self._at(key), True)


def write_named_files(lines: DataFrame, root: str, keys: Iterable[str] | None = None) -> None:
    """Write ``lines(key, position, value)`` as one text file per key under ``root``, in order of ``position``.

    With ``keys``, exactly these files are written, also those without any line.
    """
    store = Store(lines.sparkSession, root)
    staging = f"_staging-{uuid.uuid4().hex}"
    named = lines.withColumn("file", F.md5("key"))
    parts = named.repartition("file").sortWithinPartitions("file", "position").select("file", "value")
    parts.write.option("maxRecordsPerFile", 0).partitionBy("file").text(f"{store.root}/{staging}")
    if keys is None:
        keys = (row["key"] for row in lines.select("key").distinct().toLocalIterator())

    def publish(key: str) -> None:
        folder = f"{staging}/file={md5(key.encode()).hexdigest()}"
        parts = store.parts(folder)
        if parts:
            store.move(f"{folder}/{parts[0]}", key)
        else:
            store.create_empty(key)

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(publish, keys))
    store.remove_own_folder(staging)
