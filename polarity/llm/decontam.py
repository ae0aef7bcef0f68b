"""Benchmark decontamination with a positional inverted index.

Words are runs of ASCII letters (lower-cased), digits and all non-ASCII
characters.  The index stores, for each pair of adjacent words that occurs in
the benchmark, the documents and positions where the corpus has it.  A window
of ``WINDOW`` consecutive words of a benchmark item is looked up by its rarest
pair: those postings, shifted by the pair's offset, propose places where the
item may lie in a document.  The lists of the other pairs, shifted likewise,
are then intersected at these places.  Unbroken runs as long as a window are
exact phrases.

Proximity matches are places that hold at least ``CLOSE`` of an item's pairs in
order, with words changed, added or left out.  If so many pairs are there, one of
the item's rarest is too: as many as may be missing, and one more, are looked up.
Words added or left out shift the rest of the item, so the lists are intersected
at neighbouring offsets, up to ``SLIP`` words away, as well.  Items shorter than a window only match word
for word.

Everything is DataFrame operations.  The corpus is scanned once per index; only
postings of benchmark pairs are shuffled, by document.

Defined results for odd rows: a null text has no words; an item without words
matches nothing; an item shorter than a window is one window.  Ids of
documents may be null or repeated: every row is judged by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.shared import column, cut_lineage, join_small
from polarity.sources.tables import read_table

WINDOW = 10
CLOSE = 0.8
SLIP = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    """Words of a text; the first and the last entry may be empty."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS)


def _count_words(words: Column) -> Column:
    edges = (words[0] == "").cast("int") + (F.element_at(words, -1) == "").cast("int")
    return F.greatest(F.size(words) - edges, F.lit(0)).cast("long")


def _pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """Rows ``(keep.., pos, word, next)`` for adjacent words of ``words``."""
    return texts.select(*keep, "words", F.posexplode("words").alias("pos", "word")).select(
        *keep, "pos", "word", F.get("words", F.col("pos") + 1).alias("next")).where("word <> '' and next <> ''")


class Benchmark:
    """Items to look for: their words, adjacent pairs and single words."""

    def __init__(self, items: DataFrame, item_id: str = "item_id", text: str = "text"):
        entries = items.select(column(item_id).alias("item_id"), _split_words(column(text)).alias("words")).distinct()
        entries = entries.withColumn("length", _count_words(F.col("words"))).where("length > 0")
        entries = cut_lineage(entries.withColumn("entry", F.monotonically_increasing_id()))
        pairs = _pairs(entries.withColumn("lead", (F.col("words")[0] == "").cast("int")), "entry", "item_id", "length", "lead")
        self.terms = cut_lineage(pairs.select("word", "next").distinct().withColumn("term", F.monotonically_increasing_id()))
        self.pairs = cut_lineage(pairs.join(self.terms, ["word", "next"]).select(
            "entry", "item_id", "length", (F.col("pos") - F.col("lead")).alias("at"), "term"))
        self.singles = cut_lineage(entries.where("length = 1").select(
            "item_id", F.array_max("words").alias("word")).distinct())


def build_index(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Postings ``(term, doc, pos)`` of the benchmark's word pairs in ``docs(doc, words)``."""
    return cut_lineage(join_small(_pairs(docs, "doc"), benchmark.terms, ["word", "next"]).select("term", "doc", "pos"))


def _places(index: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``(doc, entry, start)``: where an item may lie in a document, by the rarest pair of each window."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    size = F.least(F.lit(WINDOW), "length")
    first, last = F.greatest(F.col("at") - size + 2, F.lit(0)), F.least("at", F.col("length") - size)
    windows = benchmark.pairs.join(counts, "term", "left").fillna(0, ["n"]).withColumn(
        "window", F.explode(F.sequence(first, last.cast("int"))))
    anchors = windows.groupBy("entry", "window").agg(F.min_by(F.struct("at", "term", "n"), F.struct("n", "at")).alias("rarest"))
    # A window with a pair that the corpus lacks occurs nowhere.
    anchors = anchors.where("rarest.n > 0").select("entry", "rarest.at", "rarest.term").distinct()
    return join_small(index, anchors, "term").select("doc", "entry", (F.col("pos") - F.col("at")).alias("start")).distinct()


def find_passages(index: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Windows of items found word for word: ``(doc, item_id, first, last)``, positions of words in the document."""
    wanted = cut_lineage(_places(index, benchmark)).join(benchmark.pairs, "entry").withColumn("pos", F.col("start") + F.col("at"))
    found = wanted.join(index, ["doc", "pos", "term"]).select("doc", "entry", "item_id", "length", "start", "pos").distinct()
    place = Window.partitionBy("doc", "entry", "start")
    runs = found.withColumn("run", F.col("pos") - F.row_number().over(place.orderBy("pos")))
    runs = runs.groupBy("doc", "entry", "item_id", "length", "start", "run").agg(
        F.min("pos").alias("first"), (F.max("pos") + 1).alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(WINDOW), "length")).select("doc", "item_id", "first", "last")


def find_close(index: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Items of which a document has at least ``CLOSE`` of the pairs in order at one place: ``(doc, item_id, share)``."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    ranked = benchmark.pairs.join(counts, "term", "left").fillna(0, ["n"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("entry").orderBy("n", "at")))
    may_lack = F.floor((F.col("length") - 1) * (1 - CLOSE) + 1e-9)
    rarest = ranked.where((F.col("length") >= WINDOW) & (F.col("rank") <= may_lack + 1) & (F.col("n") > 0)).select("entry", "at", "term")
    places = cut_lineage(join_small(index, rarest, "term").select("doc", "entry", (F.col("pos") - F.col("at")).alias("start")).distinct())
    near = F.explode(F.sequence(F.lit(-SLIP), F.lit(SLIP))).alias("slip")
    wanted = places.select("doc", "entry", "start", near).join(benchmark.pairs, "entry").withColumn(
        "pos", F.col("start") + F.col("slip") + F.col("at"))
    found = wanted.join(index, ["doc", "pos", "term"]).groupBy("doc", "entry", "item_id", "length", "start").agg(
        F.least(F.size(F.collect_set("at")), F.size(F.collect_set("pos"))).alias("pairs"))
    share = F.col("pairs") / (F.col("length") - 1)
    return found.where(share >= CLOSE - 1e-9).groupBy("doc", "item_id").agg(F.max(share).alias("share"))


def _find_single_words(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    words = docs.select("doc", F.posexplode("words").alias("first", "word"))
    return join_small(words, benchmark.singles, "word").select("doc", "item_id", "first", F.col("first").alias("last"))


def _row_key(id: str, text: str) -> Column:
    """Equal for rows with the same id and text only."""
    return F.struct(column(id).alias("id"), F.xxhash64(column(text)).alias("text"))


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, words, words inside benchmark windows, the items found
    word for word, and those of at least a window found closely, as an array of ``(item_id, share)``."""
    return _judge(docs, items, id, text).select(F.col("doc.id").alias(id), "n_words", "n_hit", "items", "close")


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no passage of the benchmark, word for word or with a few words changed."""
    found = _judge(docs, items, id, text).where("n_hit > 0 or size(close) > 0").select(F.col("doc").alias("key")).distinct()
    rows = docs.select(_row_key(id, text).alias("key"), F.struct(*[column(c) for c in docs.columns]).alias("row"))
    return join_small(rows, found, "key", "left_anti").select("row.*")


def _judge(docs: DataFrame, items: DataFrame, id: str, text: str) -> DataFrame:
    benchmark = Benchmark(items)
    words = docs.select(_row_key(id, text).alias("doc"), _split_words(column(text)).alias("words"))
    index = build_index(words, benchmark)
    hits = find_passages(index, benchmark)
    close = find_close(index, benchmark).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct(F.col("item_id").cast("string").alias("item_id"), "share"))).alias("close"))
    if not benchmark.singles.isEmpty():
        hits = hits.union(_find_single_words(words, benchmark))
    by_doc = hits.groupBy("doc").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    by_doc = by_doc.select("doc", F.size(covered).cast("long").alias("n_hit"), "items").join(close, "doc", "full")
    return words.select("doc", _count_words(F.col("words")).alias("n_words")).join(by_doc, "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("close", F.array().cast("array<struct<item_id:string,share:double>>")).alias("close"))


def check_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and the items they come from."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "close")
