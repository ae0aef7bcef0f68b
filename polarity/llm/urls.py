"""URL filter: host rules first, then a character language-model ratio.

Rules name a host and the start of a path; the longest that fits decides.  For
all other URLs two smoothed variable-order Markov models, one of accepted and one of
rejected URLs, compare how likely each makes the URL's characters.  The
difference of log-likelihoods per character is held against a threshold that is
calibrated on URLs kept out of the counts.

Counts cover all labelled URLs.  They are kept in a table of ``SLOTS`` hashed
contexts per class, so what is broadcast has a fixed size however many URLs
there are.

Defined results for odd rows: a null URL is read as an empty one; it has no host
or path and is judged by the models.  If one class has no URLs, all URLs without
a rule are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.words import blocks, mix64
from polarity.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK),
)
#: Longest context in characters.
ORDER = 5
SLOTS = 1 << 19
#: Weight of the next shorter context's estimate.
SMOOTHING = 2.0
_EDGE = 0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path starts this one."""
    tests = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        tests.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _contexts(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each character after its contexts of 0 to ``ORDER`` characters, of the contexts, and the URL of each."""
    data = np.frombuffer(b"".join(url + b"\0" for url in run), np.uint8).astype(np.uint64)
    lengths = np.array([len(url) + 1 for url in run])
    owner = np.repeat(np.arange(len(run)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    with_next, alone, context = [], [], np.zeros(len(data), np.uint64)
    for order in range(ORDER + 1):
        if order:
            before = np.concatenate((np.zeros(order, np.uint64), data))[: len(data)]
            context = context * np.uint64(0x100000001B3) + np.where(place >= order, before, _EDGE) + np.uint64(1)
        key = mix64(context + np.uint64(order << 56))
        alone.append(mix64(key) % np.uint64(SLOTS))
        with_next.append(mix64(key + data + np.uint64(1)) % np.uint64(SLOTS))
    return np.stack(with_next).astype(np.int64), np.stack(alone).astype(np.int64), owner


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for verdict, urls in batch.groupby("verdict")["url"]:
            counts = np.zeros(SLOTS, np.int64)
            for _, run in blocks([u.encode() for u in urls]):
                with_next, alone, _ = _contexts(run)
                counts += np.bincount(np.concatenate((with_next.ravel(), alone.ravel())), minlength=SLOTS)
            slots = np.flatnonzero(counts)
            yield pd.DataFrame({"verdict": verdict, "slot": slots, "n": counts[slots]})


def score_urls(urls: list[str | None], accepted: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Difference of log-likelihoods per character, positive for URLs like the accepted ones."""
    out = []
    for _, run in blocks([(u or "").encode() for u in urls]):
        with_next, alone, owner = _contexts(run)
        ratio = 0.0
        for counts, sign in ((accepted, 1), (rejected, -1)):
            chance = np.full(len(owner), 1 / 256)
            for order in range(ORDER + 1):
                chance = (counts[with_next[order]] + SMOOTHING * chance) / (np.maximum(counts[alone[order]], counts[with_next[order]]) + SMOOTHING)
            ratio = ratio + sign * np.log(chance)
        out.append(np.bincount(owner, ratio) / np.bincount(owner))
    return np.concatenate(out) if out else np.zeros(0)


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Counts of accepted and rejected URLs from ``labelled(url, verdict)``; None if a class is missing."""
    sums = labelled.where("url is not null").mapInPandas(_count, "verdict string, slot int, n long").groupBy("verdict", "slot").agg(F.sum("n").alias("n")).toPandas()
    tables = []
    for verdict in (ALLOW, BLOCK):
        own, table = sums[sums["verdict"] == verdict], np.zeros(SLOTS)
        if own.empty:
            return None
        table[own["slot"]] = own["n"]
        tables.append(table)
    return tables[0], tables[1]


def _scorer(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]):
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(score_urls(list(batch), *shared.value))

    return score


def calibrate(scored: DataFrame) -> float:
    """The threshold with the best balanced accuracy on ``scored(score, verdict)``."""
    bins = scored.select("verdict", F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)), 2).alias("score"))
    counts = bins.groupBy("verdict", "score").count().toPandas().pivot_table(index="score", columns="verdict", values="count", fill_value=0)
    if len(counts.columns) < 2:
        return 0.0
    shares = counts / counts.sum()
    right = shares[ALLOW][::-1].cumsum()[::-1] + shares[BLOCK].cumsum().shift(fill_value=0)
    best = right[right >= right.max() - 1e-9].index
    return float(best[np.abs(best).argmin()]) - 0.005


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages(.., url)`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``."""
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules])
    labelled = ruled.where("rule is not null").select("url", by_rule.alias("verdict"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = train(labelled.where(~held_out))
    if model is None:
        return ruled.withColumns({"score": F.lit(None).cast("double"), "verdict": F.coalesce(by_rule, F.lit(ALLOW))})
    score = _scorer(spark, model)
    threshold = calibrate(labelled.where(held_out).select("verdict", score("url").alias("score")))
    judged = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return ruled.withColumn("score", score("url")).withColumn("verdict", F.coalesce(by_rule, judged))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
