"""Corpus jobs, word tokens and word pieces."""

import pytest
from polarity.operators import corpus as C
from polarity.plans import corpus as P
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("job,sql", [
    (P.ingest_reviews, P.INGEST_SQL),
    (P.select_examples, P.SELECT_EXAMPLES_SQL),
    (P.load_corpus_split, P.LOAD_TEST_SPLIT_SQL),
    (P.label_balance_by_split, P.LABEL_BALANCE_SQL),
    (P.head_rows_per_split, P.HEAD_ROWS_SQL),
    (P.encode_utf8, P.ENCODE_UTF8_SQL),
    (P.prepare_corpus_files, P.PREPARE_CORPUS_SQL),
    (P.build_vocab, P.BUILD_VOCAB_SQL),
    (P.tokenize_words, P.TOKENIZE_WORDS_SQL),
    (P.split_leakage_by_text, P.SPLIT_LEAKAGE_SQL),
])
def test_against_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_odd_rows(spark):
    # Made-up rows covering repeated ids, dirty splits and labels.
    rows = [(1, " Train", "1.0", "a"), (1, " Train", "1.0", "a"), (2, "TEST", " 1", "NA"),
            (3, "test", "pos", "x"), (4, None, "0", "y"), (5, "train", "0 ", None), (6, "train", "2", "z"),
            (7, "test", "", "w"), (8, "train", "0", "")]
    df = spark.createDataFrame(rows, "review_id long, split string, label string, text string")
    clean = {r.review_id: (r.split, r.label, r.text) for r in C.clean_reviews(df).collect()}
    assert clean == {1: ("train", 1, "a"), 2: ("test", 1, "NA"), 8: ("train", 0, "")}
    q = {r.review_id: r.reason for r in C.quarantined_reviews(df).collect()}
    assert q == {3: "label", 4: "split", 5: "text", 6: "label", 7: "label"}


def test_exact_split_sizes(spark):
    df = spark.range(0, 401).withColumnRenamed("id", "review_id")
    split = C.train_test_split(df, 0.2)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 81, "train": 320}
    again = C.train_test_split(df.repartition(7), 0.2)
    assert rows_of(split) == rows_of(again)
    assert C.test_count(15, 0.2) == 3 and C.test_count(5, 0.2) == 1


VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "movie", "##s", "cafe", "!", "un", "##good"]


def test_split_reads_its_input_twice(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    rows = spark.createDataFrame(spark.range(500, numPartitions=2).rdd.mapPartitions(counted), "review_id long")
    assert C.train_test_split(rows).groupBy("split").count().count() == 2
    assert reads.value <= 1000


def test_preprocess_and_batches(spark, tables):
    enc = P.preprocess_encode(spark, tables).collect()
    n = len(enc)
    test = [r for r in enc if r.split == "test"]
    assert len(test) == C.test_count(n, 0.2)
    for split in ("train", "test"):
        widths = {len(r.input_ids) for r in enc if r.split == split}
        assert len(widths) == 1
    for r in enc:
        assert sum(r.attention_mask) == len([x for x in r.input_ids if x != 0]) or 0 in r.input_ids
    batches = P.make_batches(spark, tables).collect()
    ids = [i for b in batches for i in b.review_ids]
    assert sorted(ids) == sorted(r.review_id for r in enc)
    for split in ("train", "test"):
        bs = sorted((b for b in batches if b.split == split), key=lambda b: b.batch_no)
        assert all(b.size == 32 for b in bs[:-1]) and 0 < bs[-1].size <= 32


def test_profile_and_distinct(spark, tables):
    prof = {r.split: r for r in P.sequence_length_profile(spark, tables).collect()}
    assert set(prof) == {"train", "test"} and all(0 <= r.unk_share <= 1 for r in prof.values())
    from tests.conftest import duck
    exact = dict(duck(tables).execute(
        f"WITH {P.CLEAN_SQL} SELECT split, count(DISTINCT t) FROM (SELECT split, "
        "unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+|[^\\s\\p{L}\\p{N}]')) t FROM clean) GROUP BY split").fetchall())
    for r in P.approx_distinct_tokens(spark, tables).collect():
        assert abs(r.distinct_tokens - exact[r.split]) <= 0.02 * exact[r.split]


def test_split_leakage_counts_reposts(spark):
    # Made-up rows: one text reposted across splits, one repeated within a split.
    rows = [(1, "train", "same"), (2, "test", "same"), (3, "train", "same"), (4, "train", "solo"),
            (5, "test", "dup"), (6, "test", "dup")]
    df = spark.createDataFrame(rows, "review_id long, split string, text string")
    got = {r.split: (r.reviews, r.shared_text) for r in C.split_leakage(df).collect()}
    assert got == {"train": (3, 2), "test": (3, 1)}
