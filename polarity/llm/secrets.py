"""Secret scans with an incremental ledger of text blobs.

Every version of every file is named by the hash of its content.  The ledger
records which blobs were scanned with which version of which rule, and what was
found.  A scan reads only pairs of blob and rule version that the ledger lacks,
each distinct blob once, and joins the findings back to all paths that have it.
Raising a rule's version scans old blobs again for that rule alone.

Defined results for odd rows: a null text is an empty one; rows that repeat a
path are versions of it and each gets the findings of its own text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.shared import column, join_small, new_folder
from polarity.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` for which ``holds``.

    ``hints`` are lower-case strings of which a text must hold one; without
    any, all texts are searched.
    """

    kind: str
    version: int
    pattern: re.Pattern
    hints: tuple[str, ...] = ()
    holds: Callable[[re.Match], bool] = bool


_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", 1, re.compile(_ASSIGNED, re.IGNORECASE | re.ASCII),
         ("password", "passwd", "secret", "token", "apikey", "api_key"), lambda m: len(m[2]) >= 8),
    Rule("access", 1, re.compile("AKIA[A-Z0-9]+"), ("akia",), lambda m: len(m[0]) >= 16),
    Rule("hex", 1, re.compile("[0-9a-f]{32,}")),
    Rule("private_key", 1, re.compile("-----BEGIN [A-Z ]*PRIVATE KEY-----"), ("private key-----",)),
    Rule("web_token", 1, re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), ("eyj",)),
    Rule("login_url", 1, re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/@]+@"), ("://",)),
)
BASE_KINDS = ("assign", "access", "hex")

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"
_FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))]))


def find_secrets(text: str, rule: Rule, lower: str | None = None) -> list[dict[str, int]]:
    """Spans of one rule, leftmost first and without overlaps."""
    lower = text.lower() if lower is None else lower
    if rule.hints and not any(hint in lower for hint in rule.hints):
        return []
    return [{"start": m.start(), "end": m.end()} for m in rule.pattern.finditer(text) if rule.holds(m)]


def create_ledger(spark: SparkSession, path: str) -> str:
    """An empty ledger in a new folder."""
    spark.createDataFrame([], LEDGER).write.parquet(path)
    return path


def scan_new(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of ``versions(path, blob, text)`` and append it to the ledger."""
    spark = versions.sparkSession
    bit = {(rule.kind, rule.version): 1 << i for i, rule in enumerate(rules)}
    marks = F.coalesce(*[F.when((F.col("kind") == kind) & (F.col("version") == version), F.lit(b)) for (kind, version), b in bit.items()])
    known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.bit_or(marks).alias("known"))
    wanted = versions.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left").select(
        "blob", "path", F.bitwise_not(F.coalesce("known", F.lit(0))).bitwiseAND((1 << len(rules)) - 1).alias("rules")).where("rules <> 0")

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, masks in batches:
            found = []
            for text, mask in zip(texts, masks):
                lower = text.lower()
                found.append([{"kind": r.kind, "version": r.version, "spans": find_secrets(text, r, lower)}
                              for i, r in enumerate(rules) if mask >> i & 1])
            yield pd.Series(found, dtype=object)

    todo = join_small(versions, wanted, ["blob", "path"]).select("blob", F.inline(search("text", "rules")))
    todo.write.mode("append").parquet(ledger)


def scan_versions(files: DataFrame, ledger: str, path: str = "path", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each row of ``files``: its path, blob and findings ``(start, order, end, kind)``, sorted.

    ``order`` is the place of the kind among the rules.
    """
    content = F.coalesce(column(text), F.lit(""))
    versions = files.select(column(path).alias("path"), F.sha2(content, 256).alias("blob"), content.alias("text"))
    scan_new(versions, ledger, rules)
    order = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), F.lit(i)) for i, r in enumerate(rules)])
    found = files.sparkSession.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0).select(
        "blob", "kind", order.alias("order"), F.inline("spans")).where("order is not null")
    by_blob = found.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "order", "end", "kind"))).alias("found"))
    return versions.select("path", "blob").join(by_blob, "blob", "left").select(
        F.col("path").alias(path), "blob", F.coalesce("found", F.array().cast(by_blob.schema["found"].dataType)).alias("found"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and all spans of secrets in every document."""
    ledger = create_ledger(spark, new_folder(spark, "secrets-ledger"))
    found = scan_versions(read_table(spark, tables_dir, "documents"), ledger, path="doc_id")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written("found").alias("spans"))
