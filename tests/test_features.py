"""Document vectors, stored encodings and the checks that precede them."""

import math
import os

from pyspark.sql import functions as F

from polarity.functions.text import md5_hash63, word_tokens
from polarity.operators import corpus as C
from polarity.operators import features as FT

TEXTS = [(1, "Good, good film"), (2, ""), (3, None), (4, "naïve 漢字 ΟΔΟΣ"), (5, "good " * 700)]


def test_hashed_indices_are_those_of_each_token(spark):
    docs = spark.createDataFrame(TEXTS, "review_id long, text string")
    slow = F.array_sort(F.array_distinct(F.transform(word_tokens("text"), lambda t: (md5_hash63(t) % 4096).cast("int"))))
    want = {r.review_id: r.indices for r in docs.select("review_id", slow.alias("indices")).collect()}
    rows = FT.embed_hashed(docs, keep=["review_id"]).collect()
    assert {r.review_id: r.indices for r in rows} == want
    assert all(r.values is None if r.indices is None else r.values == [1 / math.sqrt(len(r.indices) or 1)] * len(r.indices) for r in rows)


def test_piece_vectors_skip_special_ids(spark):
    rows = spark.createDataFrame([(1, [2, 9, 7, 9, 3, 0, 0]), (2, [2, 3]), (3, None)], "review_id long, input_ids array<int>")
    assert {r.review_id: r.indices for r in FT.embed_pieces(rows, [0, 2, 3], keep=["review_id"]).collect()} == {1: [7, 9], 2: [], 3: None}


def test_counting_valid_reviews_moves_no_texts(spark):
    rows = [(1, " Train", "1.0", "a"), (1, " Train", "1.0", "a"), (2, "test", "2", "b"), (3, "test", "0", None), (4, "test", "0", "")]
    clean = C.clean_reviews(spark.createDataFrame(rows, "review_id long, split string, label string, text string"))
    assert sorted(map(tuple, clean.collect())) == [(1, "train", 1, "a"), (4, "test", 0, "")]
    plan = clean.select("review_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
