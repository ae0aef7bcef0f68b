"""Corpus operators: validation, projection, exact seeded splits and samples.

Every operator takes the raw or clean review DataFrame and returns a new one;
nothing is collected except counts and tables whose size is bounded by
construction (the md5-prefix histogram used for exact ranks).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.text import normalized_label, normalized_split, order_key

# Hex digits of the md5 order key used to cut the key space into buckets of
# near-equal size (md5 is uniform); 4 digits give 65,536 buckets.
RANK_PREFIX_DIGITS = 4

# Digits by which ``boundary`` narrows down the keys at once, and rows it sorts in the end.
BOUNDARY_DIGITS = 3
BOUNDARY_ROWS = 10_000


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id.  Rows sharing an id are identical copies, so any
    one of them stands for the review; the aggregate combines map-side, so a
    heavily repeated id never reaches one task whole."""
    return reviews.select("review_id", "split", "label", "text").dropDuplicates(["review_id"])


def with_validity(reviews: DataFrame) -> DataFrame:
    """Adds normalised ``split_n``, ``label_n``, a ``reasons`` array (empty when valid) and ``valid``."""
    split_n = normalized_split("split")
    label_n = normalized_label("label")
    return (reviews
            .withColumn("split_n", split_n)
            .withColumn("label_n", label_n)
            .withColumn("reasons", F.filter(F.array(
                F.when(F.col("split_n").isNull(), F.lit("split")),
                F.when(F.col("label_n").isNull(), F.lit("label")),
                F.when(F.col("text").isNull(), F.lit("text"))), lambda x: x.isNotNull()))
            .withColumn("valid", split_n.isNotNull() & label_n.isNotNull() & F.col("text").isNotNull()))


def checked_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with their normalised values and validity reasons, the
    common input of ``clean_reviews`` and ``quarantined_reviews``.

    Rows are checked before copies are dropped, so that a job that needs no texts
    doesn't move them."""
    return with_validity(reviews.select("review_id", "split", "label", "text")).dropDuplicates(["review_id"])


def clean_reviews(reviews: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Valid distinct reviews: ``review_id, split, label, text``.

    Valid means split is train/test after trim and lower-case, the trimmed
    label reads as the number 0 or 1, and text is not null.  Text is kept byte
    for byte; reposts under new ids stay separate rows.
    """
    checked = checked if checked is not None else checked_reviews(reviews)
    return (checked.filter("valid")
            .select("review_id", F.col("split_n").alias("split"),
                    F.col("label_n").cast("int").alias("label"), "text"))


def quarantined_reviews(reviews: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Invalid distinct reviews with the raw values and a comma-separated reason."""
    checked = checked if checked is not None else checked_reviews(reviews)
    return (checked.filter("not valid")
            .select("review_id", "split", "label", "text",
                    F.concat_ws(",", "reasons").alias("reason")))


def select_examples(reviews: DataFrame) -> DataFrame:
    """``review_id, text, label`` per distinct review; label null unless 0 or 1."""
    return (distinct_reviews(reviews)
            .select("review_id", "text", normalized_label("label").cast("int").alias("label")))


def load_splits(clean: DataFrame, splits) -> DataFrame:
    """Clean reviews whose split is one of ``splits`` (matched trimmed, lower-case)."""
    wanted = sorted({s.strip().lower() for s in splits})
    return clean.filter(F.col("split").isin(*wanted))


def label_balance(reviews: DataFrame) -> DataFrame:
    """Counts by normalised split and label, invalid values kept as 'invalid'."""
    checked = with_validity(distinct_reviews(reviews))
    grouped = (checked
               .select(F.coalesce(F.col("split_n"), F.lit("invalid")).alias("split_value"),
                       F.coalesce(F.col("label_n").cast("string"), F.lit("invalid")).alias("label_value"),
                       F.col("text").isNull().alias("text_null"))
               .groupBy("split_value", "label_value")
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.count_if("text_null").alias("null_text")))
    # The grouped table has at most 3 x 3 rows, so a window over it is cheap.
    per_split = F.sum("reviews").over(Window.partitionBy("split_value"))
    return grouped.withColumn("share", F.col("reviews") / per_split)


def head_per_split(clean: DataFrame, n: int) -> DataFrame:
    """The ``n`` reviews with the smallest id in each split, ranked from 1.

    The rank filter becomes a window group limit, so each map task keeps only
    its own top ``n`` per split before the shuffle.
    """
    w = Window.partitionBy("split").orderBy("review_id")
    return (clean.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("split", F.col("rank").cast("int"), "review_id", "label", "text"))


def hash_order_rank(df: DataFrame, id_col: str = "review_id", by=(), seed: int = 42,
                    rank_col: str = "rank") -> DataFrame:
    """Exact 1-based rank of each row by ``(md5('<seed>:' || id), id)`` within ``by``.

    No window spans a whole group: rows are bucketed by the first hex digits of
    the key, bucket sizes are counted (at most 65,536 per group), prefix sums of
    those counts give each bucket's offset, and rows are ranked inside their
    bucket only.  Since md5 is uniform, buckets are near-equal in size whatever
    the skew of ``by``.
    """
    by = list(by)
    keyed = (df.withColumn("_key", order_key(id_col, seed))
             .withColumn("_bucket", F.substring("_key", 1, RANK_PREFIX_DIGITS)))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*by, "_bucket").orderBy("_key", id_col)
    return (keyed.join(offsets, on=[*by, "_bucket"], how="inner")
            .withColumn(rank_col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop("_key", "_bucket", "_offset"))


def test_count(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly (0.2 * 15 is 3, not 3.0000000000000004)."""
    return math.ceil(Fraction(str(test_size)) * n)


def boundary(ids: DataFrame, rank: int, id_col: str = "review_id", seed: int = 42) -> tuple[str, int] | None:
    """The ``rank``-th row (from 1) in seeded md5 order, as ``(key, id)``; null for rank 0.

    Rows are counted by the first digits of their keys, then only those that share
    the right digits are counted by more, until few are left.  Only ids are read,
    and nothing is sorted or moved but these counts."""
    if rank < 1:
        return None
    keyed = ids.select(order_key(id_col, seed).alias("key"), F.col(id_col).alias("id"))
    digits = ""
    while True:
        keyed = keyed.where(F.col("key").startswith(digits))
        counts = keyed.groupBy(F.substring("key", 1, len(digits) + BOUNDARY_DIGITS).alias("digits")).count().orderBy("digits").collect()
        for digits, n in counts:
            if n >= rank:
                break
            rank -= n
        else:
            raise ValueError("fewer rows than the rank asked for")
        if n <= BOUNDARY_ROWS:
            found = keyed.where(F.col("key").startswith(digits)).orderBy("key", "id").limit(rank).collect()[-1]
            return found["key"], found["id"]


def up_to(last: tuple[str, int] | None, id_col: str = "review_id", seed: int = 42) -> Column:
    """Whether a row is not after the boundary ``last`` in seeded md5 order."""
    if last is None:
        return F.lit(False)
    key = order_key(id_col, seed)
    return (key < last[0]) | ((key == last[0]) & (F.col(id_col) <= last[1]))


def train_test_split(clean: DataFrame, test_size: float = 0.2, seed: int = 42,
                     id_col: str = "review_id", validation_size: float = 0.0) -> DataFrame:
    """Re-split pooled examples: the first ``ceil(test_size * n)`` rows in seeded
    md5 order are ``test``, the next ``ceil(validation_size * m)`` of the other ``m``
    are ``validation`` and the rest ``train``.  Exact and independent of
    partitioning.  Rows are marked where they are, by comparing keys.  Ids are kept
    while they are counted, so the texts behind them are not read again each time."""
    ids = clean.select(id_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = ids.count()
        n_test = test_count(n, test_size)
        n_validation = test_count(n - n_test, validation_size)
        test = up_to(boundary(ids, n_test, id_col, seed), id_col, seed)
        split = F.when(test, F.lit("test"))
        if n_validation:
            split = split.when(up_to(boundary(ids, n_test + n_validation, id_col, seed), id_col, seed), F.lit("validation"))
    finally:
        ids.unpersist()
    return clean.withColumn("split", split.otherwise(F.lit("train")))


def sample_per_split(clean: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Adds ``in_sample``: the review is among the first ``n`` of its split in
    seeded md5 order (a split smaller than ``n`` is taken whole)."""
    in_sample = F.lit(False)
    for split, size in clean.groupBy("split").count().collect():
        last = boundary(clean.where(F.col("split") == split), min(n, size), seed=seed)
        in_sample = in_sample | ((F.col("split") == split) & up_to(last, seed=seed))
    return clean.withColumn("in_sample", in_sample)


def split_leakage(examples: DataFrame) -> DataFrame:
    """Per split: reviews, and how many of them share their exact text with a
    review of another split (reposts under new ids leak across an id-based
    split).  Texts are keyed by SHA-256; counts are combined per (text, split)
    and then per text (at most one entry per split), so a text repeated in a
    large share of rows never reaches one task whole and no join is needed."""
    per = (examples.select(F.sha2(F.col("text"), 256).alias("_h"), "split")
           .groupBy("_h", "split").agg(F.count(F.lit(1)).alias("_n")))
    per_text = per.groupBy("_h").agg(F.collect_list(F.struct("split", "_n")).alias("_e"))
    entries = per_text.select(F.explode("_e").alias("e"), (F.size("_e") > 1).alias("_shared"))
    return (entries.groupBy(F.col("e.split").alias("split"))
            .agg(F.sum("e._n").alias("reviews"),
                 F.sum(F.when(F.col("_shared"), F.col("e._n")).otherwise(F.lit(0))).alias("shared_text"))
            .withColumn("shared_share", F.col("shared_text") / F.col("reviews")))
