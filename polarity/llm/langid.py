"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word may be cut into pieces in many ways; a forward pass adds up the
probabilities of all of them.  The sum over a text's words, for each language,
gives the language and its posterior probability.

Piece probabilities are fitted by expectation-maximisation on about
``SAMPLE_TEXTS`` labelled texts per language, chosen by a hash of the text.
Workers keep the scores of recent words in a table of fixed size.

Defined results for odd rows: a null text, or one without any letter, is
``und`` with score 0, as is every text if no labelled text was given.  Runs of
more than ``LONGEST_WORD`` bytes are read as several words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.bpe import RANK_FILE, load_vocabulary
from polarity.llm.perfect_hash import PerfectHash
from polarity.llm.shared import column, cut_lineage
from polarity.llm.words import mix64, span_hashes, word_blocks
from polarity.sources.tables import read_table

SAMPLE_TEXTS = 2_000
ROUNDS = 3
LONGEST_WORD = 24
LONGEST_PIECE = 12
NO_LANGUAGE = "und"
_REMEMBERED_BITS = 19
_BASE = np.uint64(0x100000001B3)
_LETTER = re.compile(r"[^\W\d_]")


def _long_words_cut(starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.maximum(-(-(ends - starts) // LONGEST_WORD), 1)
    if parts.max(initial=1) == 1:
        return starts, ends, text
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + number * LONGEST_WORD
    return first, np.minimum(first + LONGEST_WORD, np.repeat(ends, parts)), np.repeat(text, parts)


class Pieces:
    """The vocabulary's pieces of up to ``LONGEST_PIECE`` bytes, found at all places of many words."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        keys = np.array([self._key(t) for t in tokens], np.uint64)
        self.index = PerfectHash(keys)
        self.piece = np.zeros(len(tokens), np.int64)
        self.piece[self.index.find(keys)] = np.arange(len(tokens))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._short(keys)] = True

    @staticmethod
    def _short(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(44)).astype(np.int64)

    @staticmethod
    def _key(token: bytes) -> int:
        key = np.zeros(1, np.uint64)
        for byte in token:
            key = key * _BASE + np.uint64(byte + 1)
        return int(mix64(key)[0])

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list]:
        """Lengths of the words (with a space in front) and their edges ``(start, length, words, pieces)``."""
        lengths = ends - starts + 1
        width = int(lengths.max(initial=0))
        letters = np.zeros((len(starts), width + LONGEST_PIECE), np.uint8)
        letters[:, 0] = 32
        for i in range(1, width):
            rows = np.flatnonzero(lengths > i)
            letters[rows, i] = data[starts[rows] + i - 1]
        edges = []
        for i in range(width):
            rows = np.flatnonzero(lengths > i)
            key = np.zeros(len(rows), np.uint64)
            for k in range(1, LONGEST_PIECE + 1):
                inside = lengths[rows] >= i + k
                rows, key = rows[inside], key[inside]
                if not len(rows):
                    break
                key = key * _BASE + letters[rows, i + k - 1] + np.uint64(1)
                mixed = mix64(key)
                maybe = np.flatnonzero(self.seen[self._short(mixed)])
                found = self.index.find(mixed[maybe])
                hit = found >= 0
                if hit.any():
                    edges.append((i, k, rows[maybe[hit]], self.piece[found[hit]]))
        return lengths, edges


def forward(lengths: np.ndarray, edges: list, chances: np.ndarray) -> np.ndarray:
    """Summed probability of reaching each place of each word, by language."""
    reach = np.zeros((len(lengths), int(lengths.max(initial=0)) + 1, chances.shape[1]))
    reach[:, 0] = 1
    for i, k, rows, pieces in edges:
        reach[rows, i + k] += reach[rows, i] * chances[pieces]
    return reach


def expected_counts(lengths: np.ndarray, edges: list, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``weights`` times per language."""
    reach = forward(lengths, edges, chances)
    total = reach[np.arange(len(lengths)), lengths]
    rest = np.zeros_like(reach)
    rest[np.arange(len(lengths)), lengths] = weights / np.maximum(total, 1e-300)
    counts = np.zeros_like(chances)
    for i, k, rows, pieces in reversed(edges):
        flow = chances[pieces] * rest[rows, i + k]
        np.add.at(counts, pieces, reach[rows, i] * flow)
        rest[rows, i] += flow
    return counts


class LanguageModel:
    """Piece probabilities of each language, and the scoring of texts."""

    def __init__(self, languages: list[str], pieces: list[bytes], chances: np.ndarray):
        self.languages, self.tokens, self.chances = languages, pieces, chances

    def __getstate__(self):
        return self.languages, self.tokens, self.chances

    def __setstate__(self, state):
        self.languages, self.tokens, self.chances = state
        self.pieces = Pieces(self.tokens)
        self.known = np.zeros(1 << _REMEMBERED_BITS, np.uint64)
        self.scores = np.zeros((1 << _REMEMBERED_BITS, len(self.languages)), np.float32)

    def _word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = span_hashes(data, starts, ends)
        slots = (hashes & np.uint64((1 << _REMEMBERED_BITS) - 1)).astype(np.int64)
        out = self.scores[slots]
        new = np.flatnonzero(self.known[slots] != hashes)
        _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
        first = new[first]
        if len(first):
            lengths, edges = self.pieces.lattice(data, starts[first], ends[first])
            total = forward(lengths, edges, self.chances)[np.arange(len(first)), lengths]
            scores = np.log(np.maximum(total, 1e-300)).astype(np.float32)
            out[new] = scores[same]
            self.known[slots[first]], self.scores[slots[first]] = hashes[first], scores
        return out

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score`` of each text."""
        n, totals = len(self.languages), []
        for block in word_blocks([t.encode() if t else b"" for t in texts]):
            starts, ends, owner = _long_words_cut(block.starts, block.ends, block.text)
            scores = self._word_scores(block.data, starts, ends)
            totals.append(np.column_stack([np.bincount(owner, scores[:, i], block.n_texts) for i in range(n)]))
        total = np.concatenate(totals) if totals else np.zeros((0, n))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        best = chance.argmax(axis=1)
        score = chance.max(axis=1) / chance.sum(axis=1)
        letters = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], bool)
        return pd.DataFrame({"lang": np.where(letters, np.array(self.languages, object)[best], NO_LANGUAGE),
                             "score": np.where(letters, score, 0.0)})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            counts: Counter = Counter()
            for block in word_blocks([t.encode() for t in group["text"]]):
                data = block.data.tobytes()
                starts, ends, _ = _long_words_cut(block.starts, block.ends, block.text)
                counts.update(data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def train(labelled: DataFrame, rank_file: str | None = None, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit piece probabilities on ``labelled(text, lang)``; None if it has no rows."""
    spark = labelled.sparkSession
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("texts") < sample_texts).select("lang", "text")
    words = cut_lineage(sample.mapInPandas(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    if not languages:
        return None
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = [t for t in load_vocabulary(path).ranks if len(t) <= LONGEST_PIECE]
    chances = np.full((len(tokens), len(languages)), 1 / len(tokens))
    for _ in range(ROUNDS):
        model = spark.sparkContext.broadcast(LanguageModel(languages, tokens, chances))

        def expect(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            counts = np.zeros_like(model.value.chances)
            for batch in batches:
                data = np.frombuffer(b"".join(batch["word"]), np.uint8)
                ends = np.cumsum(batch["word"].str.len().to_numpy(np.int64))
                weights = np.zeros((len(batch), len(model.value.languages)))
                weights[np.arange(len(batch)), np.searchsorted(model.value.languages, batch["lang"].to_numpy(str))] = batch["n"]
                counts += expected_counts(*model.value.pieces.lattice(data, np.concatenate(([0], ends[:-1])), ends), model.value.chances, weights)
            piece, lang = np.nonzero(counts)
            yield pd.DataFrame({"piece": piece, "language": lang, "n": counts[piece, lang]})

        sums = words.mapInPandas(expect, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(chances, 0.01)
        counts[sums["piece"], sums["language"]] += sums["n"]
        chances = counts / counts.sum(axis=0)
    return LanguageModel(languages, tokens, chances)


def predict_language(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score``."""
    result = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    if model is None:
        return F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(result)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.predict(list(batch))

    return predict(text)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(column("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out).select("text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
