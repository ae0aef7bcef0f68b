"""Lines that repeat across documents, as one keep bitmap per document.

Lines are compared without the blanks at their ends and without regard to the
case of A-Z.  Their 128-bit hashes are dealt over partitions by range and sorted
there by hash, document and position, so that the first document with a line
comes first and all later ones are found in one pass over the sorted rows.  Only
hashes are shuffled.  The result of a document is a bitmap of the lines to keep,
and its text is only read again where the bitmap is applied.

A line that makes up more than about one in ``HOT_SHARE`` of all lines would put
too many rows into one partition.  A sketch finds such lines, of which there can
be few; the first document of each is aggregated where the rows lie and sent to
all tasks, so these rows are never shuffled.

Bitmaps are compressed by runs: each entry stands for 64 lines of which at least
one goes (``keep``, lowest bit first) after ``skip`` times 64 lines that all stay.

Defined results for odd rows: a null text is an empty one, which is one empty
line.  Rows that repeat an id count as one document and each keep the lines that
this document keeps.  A row without an id keeps all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.shared import column, cut_lineage
from polarity.sources.tables import read_table

#: Shorter lines (in code points, without blanks at the ends) always stay.
LEAST_LENGTH = 10
HOT_SHARE = 1000

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(text: Column) -> Column:
    """For each line its hash in two parts, or null if it is too short to compare."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    stripped = F.transform(_lines(lower), lambda line: F.btrim(line, F.lit(_BLANKS)))
    return F.transform(stripped, lambda line: F.when(
        F.char_length(line) >= LEAST_LENGTH,
        F.struct(F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low"))))


def _first_holders_of_hot_lines(lines: DataFrame) -> DataFrame:
    """``(high, low, first)`` for at most a few thousand very common lines."""
    top = lines.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(high, {2 * HOT_SHARE}, {20 * HOT_SHARE})").alias("top"))
    common = top.select("n", F.explode("top").alias("entry")).where(F.col("entry.count") * HOT_SHARE > F.col("n"))
    hot = common.select(F.col("entry.item").alias("high"))
    return cut_lineage(lines.join(F.broadcast(hot), "high").groupBy("high", "low").agg(F.min("id").alias("first")))


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """``(id, version, pos)`` of all lines that an earlier document has."""
    hot = F.broadcast(_first_holders_of_hot_lines(lines))
    rest = lines.join(hot, ["high", "low"], "left_anti").repartitionByRange("high")
    in_order = Window.partitionBy("high", "low").orderBy("id", "pos")
    rest = rest.withColumn("first", F.first("id").over(in_order))
    return lines.join(hot, ["high", "low"]).select(*rest.columns).union(rest).where("id > first").select("id", "version", "pos")


def keep_bitmaps(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, version, n_dropped, bitmap)`` for each document that loses a line.

    ``version`` tells apart different texts under one id.  Documents that are
    not listed keep all lines.
    """
    hashed = cut_lineage(docs.where(column(id).isNotNull()).select(
        column(id).alias("id"), F.xxhash64(column(text)).alias("version"), _line_hashes(column(text)).alias("hashes")).where(
        F.exists("hashes", lambda h: h.isNotNull())))
    lines = hashed.select("id", "version", F.posexplode("hashes").alias("pos", "hash")).where("hash is not null").select(
        "hash.high", "hash.low", "id", "version", "pos")
    words = _repeated_lines(lines).groupBy("id", "version", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("dropped"))
    bitmaps = words.groupBy("id", "version").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"))
    return bitmaps.select("id", "version", "n_dropped", F.transform("words", lambda w, i: F.struct(
        (w["word"] - F.when(i == 0, -1).otherwise(F.get("words", i - 1)["word"]) - 1).alias("skip"),
        F.bitwise_not(w["dropped"]).alias("keep"))).alias("bitmap"))


def kept_text(text: Column, bitmap: Column) -> Column:
    """The lines that ``bitmap`` keeps, joined again; all of them if it is null."""
    words = F.flatten(F.transform(bitmap, lambda w: F.concat(F.array_repeat(F.lit(-1).cast("long"), w["skip"]), F.array(w["keep"]))))
    # The words are unpacked once per text, not once per line.
    kept = F.transform(F.array(words), lambda unpacked: F.filter(_lines(text), lambda line, i: F.coalesce(
        F.getbit(F.get(unpacked, F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1))
    return F.when(bitmap.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept[0], "\n"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each text reduced to the lines it keeps, plus ``n_lines`` (before) and ``n_dropped``."""
    bitmaps = cut_lineage(keep_bitmaps(docs, id, text)).withColumnsRenamed({"n_dropped": "__dropped", "bitmap": "__bitmap"})
    found = docs.join(bitmaps, (column(id) == bitmaps["id"]) & (F.xxhash64(column(text)) == bitmaps["version"]), "left")
    whole = docs[f"`{text}`"]
    columns = [kept_text(whole, F.col("__bitmap")).alias(text) if c == text else docs[f"`{c}`"]
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*columns, F.size(_lines(whole)).cast("long").alias("n_lines"),
                        F.coalesce("__dropped", F.lit(0)).cast("long").alias("n_dropped"))


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after dropping repeated ones, and a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
