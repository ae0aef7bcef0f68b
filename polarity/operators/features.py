"""Document vectors.

The offline default embedding hashes word tokens: index = md5-derived hash mod
``dim``, value 1 for each present index, then L2-normalised (every value is
1/sqrt(number of indices)).  Encoded word-piece ids get the same treatment with
the piece id as the index.  Vectors stay ``indices``/``values`` arrays in the
JVM; they become MLlib sparse vectors only where an estimator needs them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from polarity.functions.text import word_tokens
from polarity.session import work_dir

HASH_DIM = 4096
# Rows whose indices are sorted together: few enough to stay in a core's cache.
ROWS_AT_ONCE = 500


def _distinct_per_row(lists: pa.ListArray, indices: np.ndarray, dim: int, skip: Sequence[int] = ()) -> pa.ListArray:
    """For each list the distinct ``indices`` (below ``dim``) of its entries in ascending order, without those to skip."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    wanted = np.ones(dim, bool)
    wanted[[i for i in skip if i < dim]] = False
    found, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for first in range(0, len(lists), ROWS_AT_ONCE):
        own = lengths[first : first + ROWS_AT_ONCE]
        index = indices[starts[first] : starts[first + len(own)]]
        kept = wanted[index]
        cells = np.sort(np.repeat(np.arange(len(own)) * dim, own)[kept] + index[kept])
        cells = cells[np.diff(cells, prepend=-1) > 0]
        found.append(cells % dim)
        sizes.append(np.bincount(cells // dim, minlength=len(own)))
    ends = np.cumsum(np.concatenate(sizes))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()), mask=lists.is_null())


def hashed_indices(text, dim: int = HASH_DIM) -> Column:
    """Distinct ascending hash indices of the text's word tokens; each different token of a batch is hashed once."""
    @arrow_udf("array<int>")
    def indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            tokens = lists.flatten().cast(pa.binary()).dictionary_encode()
            hashed = np.array([int(md5(token).hexdigest()[:15], 16) % dim for token in tokens.dictionary.to_pylist()], np.int64)
            yield _distinct_per_row(lists, hashed[tokens.indices.to_numpy()], dim)

    return indices(word_tokens(text))


def unit_values(indices: Column) -> Column:
    """Binary weights scaled to unit Euclidean norm."""
    return F.array_repeat(F.lit(1.0) / F.sqrt(F.greatest(F.size(indices), F.lit(1)).cast("double")), F.size(indices))


def embed_hashed(docs: DataFrame, text_col: str = "text", dim: int = HASH_DIM, keep=()) -> DataFrame:
    """``id..., indices, values``: hashed, binary, L2-normalised token vector."""
    idx = hashed_indices(F.col(text_col), dim)
    return (docs.select(*keep, F.when(F.col(text_col).isNotNull(), idx).alias("indices"))
            .withColumn("values", F.when(F.col("indices").isNotNull(), unit_values(F.col("indices")))))


def embed_pieces(encoded: DataFrame, skip_ids, ids_col: str = "input_ids", keep=()) -> DataFrame:
    """Bag of word pieces: distinct piece ids (special and padding ids
    skipped), binary and L2-normalised."""
    skip = [int(i) for i in skip_ids]

    @arrow_udf("array<int>")
    def indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            ids = lists.flatten().to_numpy().astype(np.int64)
            yield _distinct_per_row(lists, ids, int(ids.max(initial=0)) + 1, skip)

    rows = encoded.select(*keep, indices(F.col(ids_col)).alias("indices"))
    return rows.withColumn("values", F.when(F.col("indices").isNotNull(), unit_values(F.col("indices"))))


def with_features(vectors: DataFrame, dim: int, out: str = "features") -> DataFrame:
    """Adds MLlib sparse vectors, without Python per row: their fields are written
    under the shared folder and read back under the vector type."""
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(dim).alias("size"), "indices", "values")
    stored = vectors.withColumn(out, F.when(F.col("indices").isNotNull(), fields))
    path = os.path.join(work_dir(vectors.sparkSession, "features"), "vectors")
    stored.write.parquet(path)
    schema = T.StructType([T.StructField(f.name, VectorUDT() if f.name == out else f.dataType) for f in stored.schema])
    return vectors.sparkSession.read.schema(schema).parquet(path)


def sparse_dot(indices: Column, values: Column, weights: list, bias: float = 0.0) -> Column:
    """bias + sum of weights[index] * value, as a JVM expression (no Python at
    scoring time).  The weights enter the plan as one constant."""
    w = F.split(F.lit(",".join(repr(float(x)) for x in weights)), ",").cast("array<double>")
    terms = F.zip_with(indices, values, lambda i, v: F.get(w, i) * v)
    return F.lit(float(bias)) + F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
