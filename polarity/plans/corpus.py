"""Jobs over the labelled review corpus: ingestion, projections, samples,
corpus files, vocabularies, word tokens and word-piece encodings."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import corpus as C
from polarity.operators import tokens as TK
from polarity.session import work_dir
from polarity.sources.csv_io import write_labeled_csv
from polarity.sources.encoded import load_encoded, store_encoded
from polarity.sources.tables import read_table

SAMPLE_ROWS = 200
HEAD_ROWS = 10
VOCAB_SIZE = 1000
VOCAB_MIN_COUNT = 2
BATCH_SIZE = 32
MAX_LENGTH = 512
TEST_SIZE = 0.2


def _reviews(spark, tables_dir):
    return read_table(spark, tables_dir, "reviews")


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct reviews (not persisted)."""
    return C.clean_reviews(_reviews(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> TK.Vocabulary:
    return TK.Vocabulary(spark, read_table(spark, tables_dir, "wordpieces"))


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the corpus: write the clean examples table and a quarantine of
    invalid reviews with reasons; return the clean table as written."""
    root = work_dir(spark, "ingest_reviews")
    reviews = _reviews(spark, tables_dir)
    # Both outputs come from one deduplication; its result is kept (spilling
    # to disk as needed) for the two writes, and recomputed only for blocks
    # lost with an executor.
    checked = C.checked_reviews(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        C.clean_reviews(reviews, checked).write.mode("overwrite").parquet(os.path.join(root, "clean"))
        C.quarantined_reviews(reviews, checked).write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(root, "clean"))


def select_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, text and integer label (null unless 0 or 1) per distinct review."""
    return C.select_examples(_reviews(spark, tables_dir))


def load_corpus_split(spark: SparkSession, tables_dir: str, splits=("test",)) -> DataFrame:
    """Clean reviews of the named splits."""
    return C.load_splits(clean_corpus(spark, tables_dir), splits)


def label_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts by normalised split and label, invalid values included."""
    return C.label_balance(_reviews(spark, tables_dir))


def head_rows_per_split(spark: SparkSession, tables_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` reviews of each split by id."""
    return C.head_per_split(clean_corpus(spark, tables_dir), n)


def encode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes of each review's text and whether it is a stored bytes literal."""
    d = C.distinct_reviews(_reviews(spark, tables_dir))
    return d.select("review_id", F.encode("text", "UTF-8").alias("text_utf8"),
                    F.octet_length("text").cast("int").alias("n_bytes"),
                    F.when(F.col("text").isNotNull(),
                           F.col("text").startswith("b'") & F.col("text").endswith("'")).alias("bytes_literal"))


def prepare_corpus_files(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """Write each split in full and as an ``n``-row seeded sample as headed
    CSV (``full/split=...``, ``sample/split=...``); return the clean corpus
    with ``in_sample``."""
    root = work_dir(spark, "prepare_corpus_files")
    marked = C.sample_per_split(clean_corpus(spark, tables_dir), n=n, seed=seed)
    table = os.path.join(root, "marked")
    marked.write.mode("overwrite").parquet(table)
    marked = spark.read.parquet(table)
    write_labeled_csv(marked, os.path.join(root, "full"), partition_by=["split"])
    write_labeled_csv(marked.filter("in_sample"), os.path.join(root, "sample"), partition_by=["split"])
    return marked.select("review_id", "split", "label", "text", "in_sample")


def build_vocab(spark: SparkSession, tables_dir: str, size: int = VOCAB_SIZE,
                min_count: int = VOCAB_MIN_COUNT) -> DataFrame:
    """Vocabulary of the training split's most frequent word tokens, stored as a table."""
    train = C.load_splits(clean_corpus(spark, tables_dir), ["train"])
    path = os.path.join(work_dir(spark, "build_vocab"), "vocab")
    TK.build_vocab(train, size, min_count).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-token ids of every review from the word-piece vocabulary's whole words."""
    return TK.token_ids(clean_corpus(spark, tables_dir), read_table(spark, tables_dir, "wordpieces"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct word tokens per split (HyperLogLog++, 0.5% rsd)."""
    return TK.approx_distinct_tokens(clean_corpus(spark, tables_dir))


def encode_fixed_width(spark: SparkSession, tables_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Every review as exactly ``max_length`` word-piece ids with mask."""
    return TK.encode_fixed_width(clean_corpus(spark, tables_dir), vocabulary(spark, tables_dir), max_length)


def sequence_length_profile(spark: SparkSession, tables_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Per split, word-piece lengths against the maximum sequence length."""
    return TK.length_profile(clean_corpus(spark, tables_dir), vocabulary(spark, tables_dir), max_length)


def encode_split(clean: DataFrame, vocab: TK.Vocabulary, test_size: float = TEST_SIZE,
                 max_length: int = MAX_LENGTH, seed: int = 42, stage_path: str | None = None,
                 width: int | None = None) -> DataFrame:
    """Pooled clean reviews re-split exactly, encoded, truncated, wrapped and
    padded to ``width`` or the longest sequence of each split.  With ``stage_path`` the
    unpadded ids are written there once, so the width per split and the
    padding read them instead of tokenizing twice."""
    split = C.train_test_split(clean.drop("split"), test_size=test_size, seed=seed)
    pieces = TK.piece_ids(split, vocab).withColumn("ids", TK.wrap_truncate(F.col("pieces"), vocab, max_length))
    pieces = pieces.select("review_id", "split", "label", "ids")
    if stage_path:
        pieces.write.mode("overwrite").parquet(stage_path)
        pieces = clean.sparkSession.read.parquet(stage_path)
    padded = TK.pad_longest(pieces, vocab, by=["split"], ids_col="ids", width=width)
    return padded.select("review_id", "split", "input_ids", "attention_mask", "label")


def preprocess_encode(spark: SparkSession, tables_dir: str, test_size: float = TEST_SIZE,
                      max_length: int = MAX_LENGTH) -> DataFrame:
    """Split 80/20, encode and store the examples partitioned by split, then
    reload both splits the way training jobs do."""
    root = work_dir(spark, "preprocess_encode")
    path = os.path.join(root, "encoded")
    encoded = encode_split(clean_corpus(spark, tables_dir), vocabulary(spark, tables_dir), test_size, max_length,
                           stage_path=os.path.join(root, "unpadded"))
    store_encoded(encoded, path)
    return load_encoded(spark, path, "train").unionByName(load_encoded(spark, path, "test"))


def split_leakage_by_text(spark: SparkSession, tables_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """After the seeded 80/20 re-split, how many reviews of each split share
    their exact text with a review of the other split."""
    split = C.train_test_split(clean_corpus(spark, tables_dir).drop("split"), test_size=test_size)
    return C.split_leakage(split).select("split", "reviews", "shared_text", "shared_share")


def make_batches(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Training batches of the encoded examples of each split."""
    encoded = preprocess_encode(spark, tables_dir)
    return TK.make_batches(encoded.select("review_id", "split", "label"), batch_size)


# DuckDB oracles.

CLEAN_SQL = """
  d AS (SELECT DISTINCT ON (review_id) review_id, split, label, text FROM reviews ORDER BY review_id),
  v AS (SELECT review_id, lower(trim(split)) AS s, TRY_CAST(trim(label) AS DOUBLE) AS l, text FROM d),
  clean AS (SELECT review_id, s AS split, l::INTEGER AS label, text FROM v
            WHERE s IN ('train', 'test') AND l IN (0, 1) AND text IS NOT NULL)"""

INGEST_SQL = f"WITH {CLEAN_SQL} SELECT review_id, split, label, text FROM clean"

SELECT_EXAMPLES_SQL = f"""WITH {CLEAN_SQL}
SELECT review_id, text, CASE WHEN l IN (0, 1) THEN l::INTEGER END AS label FROM v"""

LOAD_TEST_SPLIT_SQL = f"WITH {CLEAN_SQL} SELECT review_id, split, label, text FROM clean WHERE split = 'test'"

LABEL_BALANCE_SQL = f"""WITH {CLEAN_SQL},
  b AS (SELECT CASE WHEN s IN ('train', 'test') THEN s ELSE 'invalid' END AS split_value,
               CASE WHEN l IN (0, 1) THEN l::INTEGER::VARCHAR ELSE 'invalid' END AS label_value, text FROM v),
  g AS (SELECT split_value, label_value, count(*) AS reviews, count(*) FILTER (WHERE text IS NULL) AS null_text
        FROM b GROUP BY ALL)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY split_value) AS share FROM g"""

HEAD_ROWS_SQL = f"""WITH {CLEAN_SQL},
  r AS (SELECT split, row_number() OVER (PARTITION BY split ORDER BY review_id)::INTEGER AS rank,
               review_id, label, text FROM clean)
SELECT * FROM r WHERE rank <= 10"""

ENCODE_UTF8_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews)
SELECT review_id, encode(text) AS text_utf8, octet_length(encode(text))::INTEGER AS n_bytes,
       CASE WHEN text IS NULL THEN NULL ELSE starts_with(text, 'b''') AND ends_with(text, '''') END AS bytes_literal
FROM d"""

PREPARE_CORPUS_SQL = f"""WITH {CLEAN_SQL},
  r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY md5('42:' || review_id::VARCHAR), review_id) AS rn
        FROM clean)
SELECT review_id, split, label, text, rn <= 200 AS in_sample FROM r"""

BUILD_VOCAB_SQL = f"""WITH {CLEAN_SQL},
  t AS (SELECT unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+|[^\\s\\p{{L}}\\p{{N}}]')) AS token
        FROM clean WHERE split = 'train'),
  c AS (SELECT token, count(*) AS count FROM t GROUP BY token HAVING count(*) >= 2),
  r AS (SELECT (4 + row_number() OVER (ORDER BY count DESC, token))::INTEGER AS token_id, token, count FROM c)
SELECT token_id, token, count FROM r WHERE token_id < 1000
UNION ALL SELECT * FROM (VALUES (0, '[PAD]', NULL::BIGINT), (1, '[UNK]', NULL), (2, '[CLS]', NULL),
                                (3, '[SEP]', NULL), (4, '[MASK]', NULL)) s(token_id, token, count)"""

TOKENIZE_WORDS_SQL = f"""WITH {CLEAN_SQL},
  w AS (SELECT piece, piece_id FROM wordpieces WHERE NOT starts_with(piece, '##')),
  unk AS (SELECT piece_id AS unk FROM wordpieces WHERE piece = '[UNK]'),
  t AS (SELECT review_id, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+|[^\\s\\p{{L}}\\p{{N}}]') AS toks FROM clean),
  e AS (SELECT review_id, unnest(toks) AS tok, unnest(range(len(toks))) AS pos FROM t),
  m AS (SELECT review_id, list(coalesce(w.piece_id, unk.unk) ORDER BY pos) AS ids
        FROM e LEFT JOIN w ON w.piece = e.tok CROSS JOIN unk GROUP BY review_id)
SELECT t.review_id, coalesce(m.ids, []::INTEGER[]) AS token_ids, len(t.toks)::INTEGER AS n_tokens
FROM t LEFT JOIN m USING (review_id)"""

SPLIT_LEAKAGE_SQL = f"""WITH {CLEAN_SQL},
  r AS (SELECT review_id, text,
               row_number() OVER (ORDER BY md5('42:' || review_id::VARCHAR), review_id) AS rn,
               count(*) OVER () AS n FROM clean),
  s AS (SELECT text, CASE WHEN rn <= ceil(n * 2 / 10) THEN 'test' ELSE 'train' END AS split FROM r),
  t AS (SELECT text, count(DISTINCT split) AS k FROM s GROUP BY text)
SELECT split, count(*) AS reviews, count(*) FILTER (WHERE k > 1) AS shared_text,
       count(*) FILTER (WHERE k > 1) / count(*) AS shared_share
FROM s JOIN t USING (text) GROUP BY split"""
