"""Quality rules: basic text counts plus robust multivariate outliers.

Every document gets exact counts of words, symbols, repeated lines and
repeated word runs.  Documents that fail the two base limits are rejected.  The
others are rejected when their vector of transformed statistics lies far from
the bulk of their language and source, measured by the Mahalanobis distance to
a minimum-covariance-determinant (MCD) estimate of centre and scatter.

The estimate starts from medians and repeats concentration steps: keep the
``CORE`` share of vectors nearest to the centre, then take their mean and
covariance.  Each step is one aggregation over a small table of vectors, so no
group is ever gathered in one place.  Equal vectors count once, so copies of a
document cannot become the bulk of their group.

Defined results for odd rows: a null or blank text has no words and fails the
base limits.  A language or source that is null forms a group of its own.
Groups with fewer than ``MIN_GROUP`` distinct vectors are pooled by language, and
pools that are still too small are pooled together; if even that pool is too small,
its rows are judged by the base limits alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.shared import column, cut_lineage
from polarity.llm.words import BLOCK_BYTES, blocks, mix64, shingle_hashes, span_hashes, word_blocks
from polarity.sources.tables import read_table

MIN_WORDS = 50
REPEAT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
MIN_GROUP = 200
CORE = 0.75
STEPS = 4
#: Squared distance beyond which a document is rejected.  Normal statistics stay below 40 in all but
#: one of a million texts (chi-square, 6 degrees of freedom); real ones have longer tails.
CUTOFF = 60.0
STATISTICS = ("word_length", "symbols", "dup_lines", "repeats", "capitals", "variety")
#: Least standard deviation of each statistic, below which differences don't matter.
LEAST_SPREAD = (0.05, 0.25, 0.15, 0.15, 0.03, 0.03)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DOUBLES = T.ArrayType(T.DoubleType())
_MEASURES = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("vector", _DOUBLES)])
_MODEL = T.StructType([T.StructField("centre", _DOUBLES), T.StructField("inverse", _DOUBLES)])

WHITE = b" \t\n\v\f\r"
SPACED = np.arange(256, dtype=np.uint8)
SPACED[0] = 0xFF  # a NUL belongs to a word; 0xFF never occurs in UTF-8
SPACED[list(WHITE)] = 0


def _member(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table


_IS_SYMBOL = _member(SYMBOLS)
_IS_CAPITAL = _member(bytes(range(65, 91)))
_IS_SOLID = np.ones(256, np.uint8)
_IS_SOLID[list(WHITE)] = 0
#: First bytes of code points that aren't white space.
_IS_CHAR = _IS_SOLID.copy()
_IS_CHAR[0x80:0xC0] = 0


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys of texts: whether it occurs twice in its text, and whether it occurred earlier."""
    own = mix64(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    same = np.concatenate((own[order][1:] == own[order][:-1], [False]))
    later = np.concatenate(([False], same[:-1]))
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], earlier[order] = same | later, later
    return twice, earlier


def _line_repeats(run: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text_ends = np.cumsum([len(t) + 1 for t in run])
    owner = np.searchsorted(text_ends, ends, side="right")
    owner = np.where(owner < len(run), owner, len(run) - 1)
    solid = np.concatenate(([0], np.cumsum(_IS_SOLID[data], dtype=np.int64)))
    filled = solid[ends] > solid[starts]
    owner, starts, ends = owner[filled], starts[filled], ends[filled]
    _, earlier = _repeated(span_hashes(data, starts, ends), owner)
    return np.bincount(owner[earlier], minlength=len(run))


def measure_texts(texts: list[bytes | None]) -> pd.DataFrame:
    """Counts and transformed statistics of UTF-8 texts, one row per text."""
    parts = []
    for (_, run), block in zip(blocks(texts), word_blocks(texts, SPACED, BLOCK_BYTES), strict=True):
        n, at = block.n_texts, block.text_starts
        raw = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
        total = lambda table: np.add.reduceat(table[raw], at, dtype=np.int64)
        words = np.diff(block.bounds)
        runs, owner = shingle_hashes(block, 3)
        whole = words[owner] >= 3
        runs, owner = runs[whole], owner[whole]
        twice, _ = _repeated(runs, owner)
        # run k of a text starts at its k-th word
        first = block.bounds[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
        covered = np.zeros(len(block.hashes) + 3, bool)
        for k in range(3):
            covered[first[twice] + k] = True
        repeats = np.bincount(block.text[covered[: len(block.hashes)]], minlength=n)
        _, seen = _repeated(block.hashes, block.text)
        distinct = words - np.bincount(block.text[seen], minlength=n)
        chars, lines = total(_IS_CHAR), _line_repeats(run)
        some = np.maximum(words, 1)
        vector = np.column_stack((
            np.log(np.maximum(chars, 1) / some),
            np.log1p(100 * total(_IS_SYMBOL) / some),
            lines / np.maximum(total(_member(b"\n")), 1),
            repeats / some,
            total(_IS_CAPITAL) / np.maximum(chars, 1),
            np.log(np.maximum(distinct, 1)) / np.log(some + 1),
        ))
        parts.append(pd.DataFrame({
            "n_words": words, "word_chars": chars, "n_symbols": total(_IS_SYMBOL), "n_dup_lines": lines,
            "n_repeat_words": repeats, "vector": list(vector),
        }))
    return pd.concat(parts, ignore_index=True)


@F.pandas_udf(_MEASURES)
def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield measure_texts(list(batch)) if len(batch) else pd.DataFrame(columns=[*COUNTS, "vector"])


def _moments(rows: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the vectors ``v`` of each ``group``."""
    d = len(STATISTICS)
    sums = [F.sum(F.col("v")[i]) for i in range(d)]
    products = [F.sum(F.col("v")[i] * F.col("v")[j]) for i in range(d) for j in range(d)]
    return rows.groupBy("group").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"),
                                     F.array(*products).alias("products"))


@F.pandas_udf(_MODEL)
def _fit(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.DataFrame:
    d = len(STATISTICS)
    out = []
    for count, total, square in zip(n, sums, products):
        centre = np.asarray(total) / count
        scatter = np.asarray(square).reshape(d, d) / count - np.outer(centre, centre)
        # The core of a normal distribution is narrower than the whole (6 dimensions, 75 %).
        scatter = scatter * 1.35 + np.diag(np.square(LEAST_SPREAD))
        out.append((centre, np.linalg.inv(scatter).ravel()))
    return pd.DataFrame(out, columns=["centre", "inverse"])


def _distance(vector: Column, centre: Column, inverse: Column) -> Column:
    d = len(STATISTICS)
    gap = [vector[i] - centre[i] for i in range(d)]
    return sum(gap[i] * gap[j] * inverse[i * d + j] for i in range(d) for j in range(d))


def robust_fit(vectors: DataFrame) -> DataFrame:
    """MCD centre and inverse scatter of each ``group`` of at least ``MIN_GROUP`` vectors ``v``."""
    d = len(STATISTICS)
    middle = [F.percentile_approx(F.col("v")[i], 0.5, 1000) for i in range(d)]
    spread = F.array(*[F.lit(1 / s**2 if i == j else 0.0) for i, s in enumerate(LEAST_SPREAD) for j in range(d)])
    start = vectors.groupBy("group").agg(F.count("*").alias("n"), F.array(*middle).alias("centre"))
    model = start.where(F.col("n") >= MIN_GROUP).select("group", "centre", spread.alias("inverse"))
    for _ in range(STEPS):
        far = vectors.join(model, "group").select(
            "group", "v", _distance(F.col("v"), F.col("centre"), F.col("inverse")).alias("far"))
        core = far.groupBy("group").agg(F.percentile_approx("far", CORE, 1000).alias("limit"))
        fit = _moments(far.join(core, "group").where("far <= limit")).select(
            "group", _fit("n", "sums", "products").alias("fit"))
        model = cut_lineage(fit.select("group", "fit.centre", "fit.inverse"))
    return model


def _pools(vectors: DataFrame) -> DataFrame:
    """The ``group`` whose estimate judges each ``origin`` (language and source)."""
    small = F.col("n") < MIN_GROUP
    pool = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang"))
    return vectors.groupBy("origin", "lang").agg(F.count("*").alias("n")).select(
        "origin", F.when(~small, F.col("origin")).when(pool >= MIN_GROUP, F.coalesce(F.concat(F.lit("lang "), "lang"), F.lit("no lang")))
        .otherwise("rest").alias("group"))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  carry: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` .. ``n_repeat_words``, ``base_failed``, ``kept`` and ``distance``.

    ``carry`` names the columns of ``docs`` to return, all by default; those
    with the name of a result are replaced by it.  ``distance`` is null where
    a document was judged by the base limits alone.
    """
    results = {*COUNTS, "base_failed", "distance", "kept"}
    held = [c for c in (carry or docs.columns) if c not in results]
    failed = (F.col("m.n_words") < MIN_WORDS) | (F.col("m.n_repeat_words") > REPEAT_SHARE * F.col("m.n_words"))
    measured = docs.select(
        F.struct(*[column(c) for c in held]).alias("row"), column(lang).cast("string").alias("lang"),
        F.to_json(F.struct(column(lang).alias("lang"), column(source).alias("source"))).alias("origin"),
        _measures(F.encode(column(text), "utf-8")).alias("m"))
    measured = cut_lineage(measured.withColumn("base_failed", failed))

    rounded = F.transform("m.vector", lambda x: F.round(x, 3))
    vectors = measured.where("not base_failed").select("origin", "lang", rounded.alias("v")).distinct()
    vectors = cut_lineage(vectors)
    pools = cut_lineage(_pools(vectors))
    model = robust_fit(vectors.join(pools, "origin").select("group", "v"))
    judges = cut_lineage(pools.join(model, "group").drop("group"))

    distance = _distance(F.col("m.vector"), F.col("centre"), F.col("inverse"))
    return measured.join(judges, "origin", "left").select(
        *[F.col("row").getField(c).alias(c) for c in held], *[F.col("m").getField(c).alias(c) for c in COUNTS],
        "base_failed", (~F.col("base_failed") & F.coalesce(distance <= CUTOFF, F.lit(True))).alias("kept"),
        F.when(~F.col("base_failed"), distance).alias("distance"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_quality(docs, carry=["doc_id"])
