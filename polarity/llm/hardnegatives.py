"""Hard negatives: rows of another label that score almost as high as a positive.

A score is the inner product of two integer vectors.  For each anchor the rows of
its own label with the highest scores are its positives, and for each positive the
best rows of other labels inside a window just below its score are the negatives.

The search uses an inverted multi-index.  Each half of the vectors has a codebook,
and a row belongs to the cell of its two nearest entries.  An entry's inner product
with the anchor's half, plus the anchor's length times the distance of the farthest
row of that entry, bounds what this half can add to a score.  A heap visits the
cells by the sum of their two bounds, without computing all sums.  The search ends
when the next bound shows that no unseen row can enter a result any more, so
results are exact whatever the codebooks are; these are fitted to a sample.

Rows are never moved: each task indexes its own rows in blocks of bounded size and
looks up all anchors of a block that is sent to all tasks.  Only its best rows per
anchor are shuffled.

Defined results for odd rows: a row takes no part if its label or vector is null
or if a component is null, NaN or infinite.  Shorter vectors are padded with zeros.
Rows that repeat an id are separate rows, but never partners of each other.
Components are limited so that scores fit into 64 bits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.shared import column, cut_lineage
from polarity.llm.vectorcodes import integer_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 50, 95

#: Entries in the codebook of each half, and rows that these are fitted to.
HALF_ENTRIES = 16
SAMPLE_ROWS = 4096
#: Bytes of vectors that a task indexes at once, and bytes of anchors that are sent to all tasks at once.
INDEX_BYTES = 32 << 20
ANCHOR_BYTES = 32 << 20
#: Rows from neighbouring cells that are scored together.
SCORED_ROWS = 512


def fit_half_codebooks(vectors: np.ndarray) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by a few rounds of k-means."""
    books = []
    for half in np.array_split(vectors.astype(float), 2, axis=1):
        book = np.unique(half, axis=0)
        book = book[np.linspace(0, len(book) - 1, min(HALF_ENTRIES, len(book))).astype(int)]
        for _ in range(10):
            nearest = _nearest(half, book)
            used = np.unique(nearest)
            book[used] = [half[nearest == entry].mean(axis=0) for entry in used]
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(axis=1) - 2 * half @ book.T, axis=1)


class CellIndex:
    """An inverted multi-index of one block of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        halves = np.array_split(vectors.astype(float), 2, axis=1)
        entries = [_nearest(half, book) for half, book in zip(halves, books)]
        cells = entries[0] * len(books[1]) + entries[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bounds = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.books, self.radii = books, []
        for half, book, entry in zip(halves, books, entries):
            radius = np.full(len(book), -np.inf)  # an entry without rows is never worth a visit
            np.maximum.at(radius, entry, np.sqrt(((half - book[entry]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        largest = int(np.abs(vectors).max(initial=0))
        self.exact_floats = largest * largest * vectors.shape[1] < 2**53
        self.floats = self.vectors.astype(float) if self.exact_floats else None

    def _cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Upper bound of the scores in a cell, and the cell, from the highest bound on."""
        sides = []
        for half, book, radius in zip(np.array_split(anchor.astype(float), 2), self.books, self.radii):
            length = np.sqrt(half @ half)
            # Rounding errors are far below the last part.
            bound = book @ half + length * radius + 1e-12 * length * (np.sqrt((book**2).sum(axis=1)) + radius)
            order = [entry for entry in np.argsort(-bound) if radius[entry] >= 0]
            sides.append((bound[order].tolist(), order))
        (left, left_entry), (right, right_entry) = sides
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, left_entry[i] * len(self.books[1]) + right_entry[j]
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows of a few cells at a time, their scores, and an upper bound of all scores still to come."""
        waiting: list[np.ndarray] = []
        for bound, cell in self._cells(anchor):
            if sum(map(len, waiting)) >= SCORED_ROWS:
                yield *self._scored(np.concatenate(waiting), anchor), bound
                waiting = []
            if self.bounds[cell] < self.bounds[cell + 1]:
                waiting.append(np.arange(self.bounds[cell], self.bounds[cell + 1]))
        if waiting:
            yield *self._scored(np.concatenate(waiting), anchor), -np.inf

    def _scored(self, rows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.exact_floats:
            return rows, (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        return rows, self.vectors[rows] @ anchor


class Best:
    """The ``size`` best rows so far with a score from ``low`` to ``high``: highest score first, then least id."""

    def __init__(self, size: int, low: int = -(2**63), high: int = 2**63 - 1):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores <= self.high) & (scores >= max(self.low, self.scores[-1] if len(self.scores) == self.size else self.low))
        if inside.any():
            scores, ids = np.concatenate((self.scores, scores[inside])), np.concatenate((self.ids, ids[inside]))
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]

    def settled(self, bound: float) -> bool:
        """Whether no row with a score of at most ``bound`` can still enter."""
        return bound < self.low or self.low > self.high or (len(self.scores) == self.size and bound < self.scores[-1])


@dataclass
class Anchors:
    """A block of anchors and, for each, the windows ``(low, high)`` of scores in which to look for rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: list[list[tuple[int, int]]]


def _fixed_width(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix, padded with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) * 8 * width >= INDEX_BYTES:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _search(rows: DataFrame, width: int, books: list[np.ndarray], anchors: Broadcast, same_label: bool, size: int) -> DataFrame:
    """``(anchor, window, place, score, id)``: the ``size`` best rows in each window of each anchor."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = anchors.value
        best = [[Best(size, *window) for window in windows] for windows in wanted.windows]
        for block in _blocks(batches, width):
            ids, labels = (np.asarray(block.column(c)) for c in ("id", "label"))
            index = CellIndex(ids, labels, _fixed_width(block.column("vector").combine_chunks(), width), books)
            for own_id, own_label, vector, lists in zip(wanted.ids, wanted.labels, wanted.vectors, best):
                for found, scores, bound in index.visit(vector) if lists else ():
                    fits = ((index.labels[found] == own_label) == same_label) & (index.ids[found] != own_id)
                    for one in lists:
                        one.add(scores[fits], index.ids[found[fits]])
                    if all(one.settled(bound) for one in lists):
                        break
        for anchor, lists in enumerate(best):
            for window, one in enumerate(lists):
                if len(one.ids):
                    yield pa.RecordBatch.from_pydict({
                        "anchor": pa.array([anchor] * len(one.ids), pa.int32()), "window": pa.array([window] * len(one.ids), pa.int32()),
                        "score": pa.array(one.scores), "id": pa.array(one.ids)})

    found = rows.select("id", "label", "vector").mapInArrow(look_up, "anchor int, window int, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id"))
    return cut_lineage(found.withColumn("place", place).where(F.col("place") <= size))


def _mine(rows: DataFrame, width: int, books: list[np.ndarray], block: pd.DataFrame) -> DataFrame:
    """Hard negatives of one block of anchors."""
    sc = rows.sparkSession.sparkContext
    vectors = _fixed_width(pa.array(block["vector"], pa.list_(pa.int64())), width)
    anchors = Anchors(block["id"].to_numpy(), block["label"].to_numpy(), vectors, [[(-(2**63), 2**63 - 1)]] * len(block))
    positives = _search(rows, width, books, sc.broadcast(anchors), True, POSITIVES)
    windows: list[list[tuple[int, int]]] = [[] for _ in range(len(block))]
    for row in positives.orderBy("anchor", "place").toLocalIterator():
        # Smallest and largest whole scores between the two percentages.
        windows[row["anchor"]].append((-(-LEAST * row["score"] // 100), MOST * row["score"] // 100))
    anchors = Anchors(anchors.ids, anchors.labels, vectors, windows)
    negatives = _search(rows, width, books, sc.broadcast(anchors), False, NEGATIVES)
    ids = rows.sparkSession.createDataFrame([(i, int(own)) for i, own in enumerate(anchors.ids)], "anchor int, anchor_id long")
    positives = positives.select("anchor", (F.col("place") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor", "window"]).join(F.broadcast(ids), "anchor").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for all anchors among ``vectors``."""
    usable = integer_vectors(vectors.where(column(label).isNotNull() & column(id).isNotNull()), vector, SCALE)
    limit = F.floor(F.sqrt(F.lit(2.0**62) / F.greatest(F.size(column(vector)), F.lit(1))))
    rows = cut_lineage(usable.select(
        column(id).cast("long").alias("id"), F.xxhash64(column(label)).alias("label"), is_anchor.alias("is_anchor"),
        F.transform(column(vector), lambda x: F.greatest(-limit, F.least(limit, x))).alias("vector")))
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 2)
    anchors = rows.where("is_anchor").select("id", "label", "vector")
    n_blocks = -(-anchors.count() * 8 * width // ANCHOR_BYTES)
    if n_blocks:
        sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas()
        books = fit_half_codebooks(_fixed_width(pa.array(sample["vector"], pa.list_(pa.int64())), width))
    found = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(n_blocks):
        found = found.union(cut_lineage(_mine(rows, width, books, anchors.where(
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toPandas())))
    return found

