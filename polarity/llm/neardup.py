"""Near-duplicate documents by ProbMinHash sketches, banding and verification.

Texts are weighted sets of five-word shingles; a shingle weighs as much as its words
are long, so similarity is the share of text that two documents have in common.
In a ProbMinHash sketch every shingle sends arrivals at a rate of its weight, each
to a random register; a register keeps the shingle that came first.  Two sketches
agree in a register with the probability Jaccard similarity of the two texts: the
weight of their common shingles over that of all.  Once every register is filled, a
shingle whose next arrival is later than all of them can stop, so long texts need
little more than one arrival per shingle.

Registers are cut into bands; texts that agree in a whole band meet in a bucket.
Classes grow in two rounds:

* the first compares all texts of a bucket with two of them, which connects most
  copies with few comparisons,
* the second compares every two texts of a bucket that are not in one class yet.
  Buckets with too many texts outside their largest class are first split by
  further registers, and large classes are compared in parts.

A link needs an exact similarity of the shingle sets of at least ``SIMILARITY``;
classes are the connected components of the links.  A bucket returns no more links
than it has texts, which is enough to connect them.

Exact copies are reduced to one text before all this.

Defined results for odd rows: a text that is null or has no words is never a
duplicate.  A text of fewer than five words is one shingle.  Rows that repeat
an id count as one document.  A row without an id has no class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.graph import connected_components
from polarity.llm.shared import broadcast_small, column, cut_lineage, join_small
from polarity.llm.words import WordBlock, mix64, shingle_bytes, shingle_hashes, word_blocks
from polarity.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 128
#: At a similarity of 0.8 two texts miss all buckets in 1 of 20,000 cases.
BANDS, ROWS = 25, 5
#: Registers that may differ.  Texts with a similarity of 0.8 exceed this in 1 of 100,000 cases.
DIFFERENT = 44

#: Texts of a part of a bucket.  Buckets with more texts outside their largest class are split by
#: ``SPLITS`` choices of four registers; texts with a similarity of 0.8 share one of these but for 1 in 10,000,000 cases.
BUCKET_TEXTS = 256
SPLITS = (4, 30)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ARRIVALS_AT_ONCE = 1 << 16


def weighted_shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their owners and their weights from 1 to 31."""
    shingles, owner = shingle_hashes(block, SHINGLE_WORDS)
    weights = np.clip(shingle_bytes(block, SHINGLE_WORDS) // 2, 1, 31)
    own = mix64(shingles + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(own, return_index=True)
    return shingles[first], owner[first], weights[first]


def prob_minhash(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Sketches of texts: for each register the shingle that arrives first."""
    best = np.full(n_texts * REGISTERS, np.inf)
    sketch = np.zeros(n_texts * REGISTERS, np.uint64)
    clock, sent = np.zeros(len(shingles)), 0
    while len(shingles):
        at_once = int(np.clip(_ARRIVALS_AT_ONCE // len(shingles), 1, 256))
        number = np.arange(sent + 1, sent + at_once + 1, dtype=np.uint64) * _STEP
        draw = mix64(shingles[:, None] + number)
        wait = -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(wait, axis=1)
        register = owner[:, None] * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64)
        early = times < best[register]
        cells, arrivals = register[early], times[early]
        np.minimum.at(best, cells, arrivals)
        won = best[cells] == arrivals
        sketch[cells[won]] = np.broadcast_to(shingles[:, None], times.shape)[early][won]
        clock, sent = times[:, -1], sent + at_once
        going = clock < best.reshape(n_texts, REGISTERS).max(axis=1)[owner]
        shingles, owner, weights, clock = shingles[going], owner[going], weights[going], clock[going]
    return sketch.reshape(n_texts, REGISTERS)


def sketch_texts(texts: list[bytes | None]) -> pd.DataFrame:
    """For each text a bucket key per band and one byte per register; none for texts without words."""
    bands: list[np.ndarray | None] = []
    briefs: list[bytes | None] = []
    for block in word_blocks(texts):
        sketch = prob_minhash(*weighted_shingles(block), block.n_texts)
        rows = sketch[:, : BANDS * ROWS].reshape(block.n_texts, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (block.n_texts, BANDS))
        for k in range(ROWS):
            keys = mix64(keys * _STEP + rows[:, :, k])
        brief = sketch.astype(np.uint8)
        filled = np.diff(block.bounds) > 0
        bands += [row.view(np.int64) if some else None for row, some in zip(keys, filled)]
        briefs += [row.tobytes() if some else None for row, some in zip(brief, filled)]
    return pd.DataFrame({"bands": pd.Series(bands, dtype=object), "brief": pd.Series(briefs, dtype=object)})


@F.pandas_udf(T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("brief", T.BinaryType())]))
def _sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield sketch_texts(list(batch))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingle_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Distinct shingles as 27 bits of hash, which is enough within a pair of texts, and 5 of weight."""
    for batch in batches:
        sets: list[np.ndarray] = []
        for block in word_blocks(list(batch)):
            shingles, owner, weights = weighted_shingles(block)
            short = ((shingles >> np.uint64(37) << np.uint64(5)) + weights.astype(np.uint64)).astype(np.uint32).view(np.int32)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(block.n_texts + 1))
            sets += [np.unique(short[order[a:b]]) for a, b in zip(ends, ends[1:])]
        yield pd.Series(sets, dtype=object)


def _finer_keys(registers: int, groups: int, seed: int):
    """For each text its keys in ``groups`` buckets of some ``registers`` each, inside the bucket it is in."""
    chosen = np.random.default_rng(seed).permuted(np.tile(np.arange(REGISTERS), (groups, 1)), axis=1)[:, :registers]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(key: pd.Series, brief: pd.Series) -> pd.Series:
        sketch = np.frombuffer(b"".join(brief), np.uint8).reshape(-1, REGISTERS)
        found = mix64(key.to_numpy(np.int64).view(np.uint64)[:, None] + np.arange(1, groups + 1, dtype=np.uint64) * _STEP)
        for k in range(registers):
            found = mix64(found * _STEP + sketch[:, chosen[:, k]])
        return pd.Series(list(found.view(np.int64)))

    return keys


def links_among(nodes: np.ndarray, sets: list[np.ndarray], classes: np.ndarray | None = None) -> list[dict[str, int]]:
    """Links that connect all texts that are similar enough, directly, through others or by their ``classes``."""
    _, group, sizes = np.unique(nodes if classes is None else classes, return_inverse=True, return_counts=True)
    # With the largest class at the end, all that is left there belongs together.
    order = np.lexsort((group, sizes[group]))
    nodes, sets, group, links = nodes[order], [sets[i] for i in order], group[order], []
    starts = np.concatenate(([0], np.cumsum([len(own) for own in sets])))
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    weight = np.concatenate(sets) & 31
    totals = np.add.reduceat(weight, starts[:-1])
    for i in range(len(sets) - 1):
        if (group[i:] == group[i]).all():
            break
        present = np.zeros(shingle.max() + 1, bool)
        present[shingle[starts[i] : starts[i + 1]]] = True
        rest = slice(starts[i + 1], None)
        both = np.add.reduceat(weight[rest] * present[shingle[rest]], starts[i + 1 : -1] - starts[i + 1])
        for j in np.flatnonzero(both >= SIMILARITY * (totals[i] + totals[i + 1 :] - both)) + i + 1:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append({"node": nodes[j], "other": nodes[i]})
    return links


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("node", T.LongType()), T.StructField("other", T.LongType())])))
def _links_among(nodes: pd.Series, sets: pd.Series, classes: pd.Series) -> pd.Series:
    return pd.Series([links_among(*part) for part in zip(nodes, sets, classes)], dtype=object)


def _registers_apart(a: str, b: str) -> Column:
    """How many registers of two briefs differ."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(REGISTERS)), F.lit(0), lambda n, i: n + (
        F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1))).cast("int"))


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(node, other)`` whose shingle sets are similar enough.

    Only the sets of texts in ``pairs`` are moved, once each to their partners.
    """
    pairs = broadcast_small(cut_lineage(pairs.select("node", "other").distinct()))
    own = sets.select("node", F.col("shingles").alias("own"), "weight").join(pairs, "node")
    partners = sets.select(F.col("node").alias("other"), F.col("shingles").alias("others"), F.col("weight").alias("other_weight"))
    both = _weight(F.array_intersect("own", "others"))
    alike = both >= SIMILARITY * (F.col("weight") + F.col("other_weight") - both)
    return cut_lineage(own.join(partners.join(pairs, "other", "left_semi"), "other").where(alike).select("node", "other"))


def _weight(shingles: Column | str) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND(31))


def _with_several_classes(placed: DataFrame) -> DataFrame:
    """The ``(key, node, component)`` in buckets of several classes, with the number of texts outside the largest one."""
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(F.count("*").alias("classes"), (F.sum("size") - F.max("size")).alias("outside"))
    return cut_lineage(join_small(placed.select("key", "node", "component"), mixed.where("classes > 1").select("key", "outside"), "key"))


def _parts(texts: DataFrame) -> DataFrame:
    """``(part, node, component)``: every two texts of a bucket that are in different classes meet in a part.

    A bucket is dealt out in units of about ``BUCKET_TEXTS`` texts; a large class has
    units of its own, which are not compared with each other."""
    # Buckets with the same texts are looked at once.
    same = texts.groupBy("key").agg(F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"x{i}") for i in (0, 1)))
    texts = cut_lineage(join_small(texts, same.groupBy("n", "x0", "x1").agg(F.min("key").alias("key")).select("key"), "key"))
    sizes = texts.groupBy("key", "component").agg(F.count("*").alias("size"))
    large = cut_lineage(sizes.where(F.col("size") > BUCKET_TEXTS).select("key", "component", F.col("component").alias("large"), "size"))
    owned = texts.join(broadcast_small(large), ["key", "component"], "left")
    others = owned.where("large is null").groupBy("key").agg(F.count("*").alias("others"))
    units = F.ceil(F.coalesce("size", "others") / BUCKET_TEXTS)
    dealt = cut_lineage(join_small(owned, others, "key", "left").select(
        "key", "node", "component", "large", F.xxhash64("key", "large", F.pmod(F.xxhash64("node"), units)).alias("unit")))
    one = dealt.select("key", "large", "unit").distinct()
    other = one.select("key", F.col("large").alias("other_large"), F.col("unit").alias("other_unit"))
    apart = F.col("large").isNull() | F.col("other_large").isNull() | (F.col("large") != F.col("other_large"))
    pairs = one.join(other, "key").where((F.col("unit") <= F.col("other_unit")) & apart)
    parts = cut_lineage(pairs.select("unit", "other_unit").withColumn("part", F.monotonically_increasing_id()))
    members = parts.select("part", F.explode(F.array_distinct(F.array("unit", "other_unit"))).alias("unit"))
    return members.join(dealt.select("unit", "node", "component"), "unit").select("part", "node", "component")


def _star_links(buckets: DataFrame, briefs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between each text of a bucket and those with the least and the greatest id in it.

    Only pairs whose sketches agree in enough registers have their shingle sets compared."""
    centres = buckets.groupBy("key").agg(F.array(F.min("node"), F.max("node")).alias("centres"))
    pairs = join_small(buckets, centres, "key").select("node", F.explode("centres").alias("other")).where("node <> other").distinct()
    others = briefs.select(F.col("node").alias("other"), F.col("brief").alias("other_brief"))
    both = briefs.join(broadcast_small(cut_lineage(pairs)), "node").join(others, "other")
    return _verify(both.where(_registers_apart("brief", "other_brief") <= DIFFERENT), sets)


def _all_links(buckets: DataFrame, classes: DataFrame, briefs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts of a bucket that are in different ``classes``, after splitting large buckets."""
    placed = buckets.join(broadcast_small(classes), "node", "left").withColumn("component", F.coalesce("component", "node"))
    texts, level = _with_several_classes(placed), 0
    small = F.col("outside") <= BUCKET_TEXTS
    ready, waiting = texts.where(small), texts.where(~small)
    while not waiting.isEmpty():
        level += 1
        keys = _finer_keys(*SPLITS, 1000 + level)(F.col("key"), F.col("brief"))
        finer = cut_lineage(waiting.join(briefs, "node").select("node", "component", F.explode(keys).alias("key")))
        texts = _with_several_classes(finer)
        ready, waiting = ready.unionByName(texts.where(small)), texts.where(~small)
    members = _parts(ready.select("key", "node", "component")).join(sets, "node")
    grouped = members.groupBy("part").agg(F.collect_list(F.struct("node", "shingles", "component")).alias("texts"))
    found = _links_among("texts.node", "texts.shingles", "texts.component")
    return cut_lineage(grouped.select(F.explode(found).alias("pair")).select("pair.*"))


def _classes(buckets: DataFrame, briefs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``component`` of every ``node`` that has a verified link."""
    classes = cut_lineage(connected_components(_star_links(buckets, briefs, sets).toDF("a", "b")))
    links = _all_links(buckets, classes, briefs, sets)
    return classes if links.isEmpty() else cut_lineage(connected_components(links.union(classes).toDF("a", "b")))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(id, class_id)`` for each row of ``docs``.

    ``class_id`` is the least id among the documents that copies and
    near-copies link to this one; a document without any is its own class.
    """
    docs = docs.select(column(id).alias("id"), column(text).alias("text"))
    sketches = cut_lineage(docs.select(
        "id", F.md5("text").alias("digest"), _sketches(F.encode("text", "utf-8")).alias("sketch")).select("id", "digest", "sketch.*"))
    texts = sketches.where("bands is not null and id is not null")
    nodes = cut_lineage(texts.groupBy("digest").agg(F.min("id").alias("node"), F.min_by(F.struct("bands", "brief"), "id").alias("sketch")))

    buckets = nodes.select("node", F.explode("sketch.bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = cut_lineage(join_small(buckets, shared, "key").select("key", "node"))
    involved = broadcast_small(cut_lineage(buckets.select("node").distinct()))
    sets = docs.withColumnRenamed("id", "node").join(involved, "node").select(
        "node", _shingle_sets(F.encode("text", "utf-8")).alias("shingles"))
    sets = cut_lineage(sets.withColumn("weight", _weight("shingles")))
    briefs = cut_lineage(nodes.select("node", "sketch.brief").join(involved, "node", "left_semi"))
    classes = _classes(buckets, briefs, sets)
    members_of = nodes.select("digest", "node").join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"))
    return sketches.join(members_of, "digest", "left").select(
        F.col("id").alias(id), F.coalesce(F.when(F.col("bands").isNotNull(), F.col("class_id")), "id").alias("class_id"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
