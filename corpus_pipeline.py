"""From raw documents to tokens: the stages of the training corpus.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  Its result is
written as Parquet and read back as the next stage's ``docs``; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import bpe, decontam, neardup, pii, quality
from polarity.llm.shared import cut_lineage, join_small
from polarity.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base limits or the outlier test reject."""
    return quality.judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near-duplicates."""
    classes = cut_lineage(neardup.near_duplicates(docs))
    extra = classes.where("doc_id <> class_id").select("doc_id").distinct()
    repeated = cut_lineage(classes.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    kept = join_small(docs, extra.union(repeated).distinct(), "doc_id", "left_anti")
    if not repeated.isEmpty():
        again = docs.join(repeated.join(extra, "doc_id", "left_anti"), "doc_id", "left_semi")
        kept = kept.union(again.select(*kept.columns).dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, word for word or with a few words changed."""
    return decontam.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind and count the characters again."""
    return pii.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.tokenize(docs, keep=["doc_id", "lang", "source"]).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
