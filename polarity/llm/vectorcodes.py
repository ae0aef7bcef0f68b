"""Short codes for vectors: one byte per part, by codebooks of integer entries.

Components become integers and each vector is cut into ``PARTS`` equal parts.
Every part position has a codebook of up to ``ENTRIES`` entries, fitted by
repeatedly assigning all parts to their nearest entries and moving each entry to
the mean of its parts.

Distances are compared after a Walsh-Hadamard transform of the zero-padded parts
and entries.  The transform only adds and subtracts, and the squared differences
of its ``n`` coefficients sum to exactly ``n`` times the squared distance.  Its
coefficients are visited by sequency (changes of sign), which puts what a part
has in large features first, so that most entries exceed the distance of a good
one after a few coefficients and are left out.  Nothing is rounded: sums are
64-bit integers where these suffice, else Python's unbounded ones.  Components and
errors beyond 64 bits are returned as the largest 64-bit integer.

Each pass over the vectors is one Spark job whose tasks return a sum and a count
per entry; the driver only sees codebooks.

Defined results for odd rows: vectors that are null or hold a null, NaN or
infinite component are left out.  The first codebooks come from the rows with the
smallest ids (equal ids: by components); with fewer rows than entries the
codebooks are shorter.  A length that is no multiple of ``PARTS`` is padded with zeros.
Vectors of another length than the first row's have no code and no error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.shared import column, cut_lineage
from polarity.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def integer_vectors(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector is complete and finite, with ``floor(scale * x)`` of each component as ``vector``."""
    usable = column(vector).isNotNull() & ~F.exists(column(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(usable).withColumn(vector, F.transform(column(vector), lambda x: F.floor(x.cast("double") * scale)))


def sequency_order(n: int) -> np.ndarray:
    """The rows of the ``n`` by ``n`` Hadamard matrix by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < n:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """Coefficients by sequency of zero-padded integer vectors along the last axis."""
    n = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*parts.shape[:-1], n), parts.dtype)
    padded[..., : parts.shape[-1]] = parts
    half = 1
    while half < n:
        pairs = padded.reshape(*parts.shape[:-1], n // (2 * half), 2, half)
        padded = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        padded = padded.reshape(*parts.shape[:-1], n)
        half *= 2
    return padded[..., sequency_order(n)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (ties: the lower) and its squared distance for each part."""
    own, book = walsh_hadamard(parts), walsh_hadamard(entries)
    rows = np.arange(len(parts))
    n = own.shape[1]
    sums = (own[:, :1] - book[:, 0]) ** 2
    guess = np.argmin(sums, axis=1)
    limit = ((own - book[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    left = sums[row, entry]
    done, step = 1, 1
    while done < n:
        part = slice(done, done + step)
        left = left + ((own[row, part] - book[entry, part]) ** 2).sum(axis=1)
        near = left <= limit[row]
        row, entry, left = row[near], entry[near], left[near]
        done, step = done + step, 2 * step
    best = np.searchsorted(row, rows)
    limit = np.minimum.reduceat(left, best)
    least = np.flatnonzero(left == limit[row])
    code = entry[least[np.searchsorted(row[least], rows)]]
    return code, limit // n


def _matrix(column_: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``length`` components, and these vectors, cut into parts."""
    right = np.asarray(column_.value_lengths()) == length
    values = np.asarray(column_.filter(pa.array(right)).flatten()).reshape(int(right.sum()), length)
    width = -(-length // PARTS)
    padded = np.zeros((len(values), PARTS * width), np.int64)
    padded[:, :length] = values
    return right, padded.reshape(len(values), PARTS, width)


def _exact(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays as they are if 64 bits hold all sums of squares, else with Python's integers."""
    largest = max(max(int(a.max()), -int(a.min())) for a in (parts, books))
    n = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    return (parts, books) if n * (2 * n * largest) ** 2 < 2**63 else (parts.astype(object), books.astype(object))


def encode_parts(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code (one index per part) and squared error of each vector."""
    if not parts.size:
        return np.zeros(parts.shape[:2], np.int64), np.zeros(len(parts), np.int64)
    parts, books = _exact(parts, books)
    found = [nearest_entries(parts[:, i], books[i]) for i in range(PARTS)]
    return np.stack([code for code, _ in found], axis=1), sum(distance for _, distance in found)


def _first_codebooks(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Length of the vectors to encode, and codebooks ``(part, entry, component)`` from the first rows."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else 0
    rows = vectors.where(F.size("vector") == length).orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    _, parts = _matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.int64())), length)
    return length, parts.transpose(1, 0, 2).copy()


def _move_entries(vectors: DataFrame, length: int, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(books.shape[:2], np.int64)
        total = np.zeros(books.shape, object)
        for batch in batches:
            _, parts = _matrix(batch.column(0), length)
            codes, _ = encode_parts(parts, books)
            for i in range(PARTS):
                count[i] += np.bincount(codes[:, i], minlength=books.shape[1])
                for entry in np.unique(codes[:, i]):
                    own = parts[codes[:, i] == entry, i]
                    total[i, entry] += own.sum(axis=0, dtype=np.int64 if np.abs(own.astype(float)).max(initial=0) < 2**40 else object).astype(object)
        for i, entry in zip(*np.nonzero(count)):
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([i] * books.shape[2], pa.int32()), "entry": pa.array([entry] * books.shape[2], pa.int32()),
                "at": pa.array(range(books.shape[2]), pa.int32()), "n": pa.array([count[i, entry]] * books.shape[2], pa.int64()),
                "total": pa.array([str(x) for x in total[i, entry]], pa.string())})

    found = vectors.select("vector").mapInArrow(sums, "part int, entry int, at int, n long, total string")
    moved = books.copy()
    for row in found.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[row["part"], row["entry"], row["at"]] = int(row["total"]) // row["n"]
    return moved


class VectorCodes:
    """Codebooks fitted to a table of vectors, and the codes they give."""

    def __init__(self, length: int, books: np.ndarray):
        self.length, self.books = length, books

    @classmethod
    def fit(cls, vectors: DataFrame) -> VectorCodes:
        """Fit to all rows of ``vectors(id, vector)``, written before, with integer components."""
        length, books = _first_codebooks(vectors)
        for _ in range(ROUNDS if books.size else 0):
            books = _move_entries(vectors, length, books)
        return cls(length, books)

    def encode(self, vector: str = "vector") -> Column:
        """Struct of the ``code``, two hexadecimal digits per part, and its squared ``error``."""
        length, books = self.length, self.books

        @F.pandas_udf("code string, error long")
        def codes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                right, parts = _matrix(pa.array(batch, pa.list_(pa.int64())), length)
                code, error = encode_parts(parts, books)
                out = pd.DataFrame({"code": pd.Series(None, range(len(batch)), object), "error": pd.array([None] * len(batch), "Int64")})
                out.loc[right, "code"] = [row.tobytes().hex() for row in code.astype(np.uint8)]
                out.loc[right, "error"] = np.minimum(error, 2**63 - 1).astype(np.int64)
                yield out

        return codes(vector)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.books.ravel())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", *keep: str) -> tuple[DataFrame, VectorCodes]:
    """``(id, keep.., code, error)`` for each usable row, and the codebooks."""
    rows = cut_lineage(integer_vectors(vectors, vector, SCALE).select(
        column(id).alias("id"), column(vector).alias("vector"), *[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)]))
    fitted = VectorCodes.fit(rows)
    coded = rows.withColumn("coded", fitted.encode())
    return coded.select(F.col("id").alias(id), *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], "coded.code", "coded.error"), fitted


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, next to the summed error of its label."""
    coded, fitted = compress_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    coded = cut_lineage(coded)
    by_label = cut_lineage(coded.groupBy(F.col("label").alias("of_label")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2**63 - 1)).cast("long").alias("label_error")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(fitted.digest()).alias("codebooks_sha256"))
