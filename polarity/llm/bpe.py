"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern.  Pre-tokens
that are themselves in the vocabulary are resolved by a minimal perfect hash;
the others are merged pair by pair, lowest rank first; long ones with a heap of
pairs over a linked list of bytes.  Both tiers run once for each distinct pre-token
of a block of texts; a worker remembers recent results, at most about twice
``REMEMBERED``, so its memory does not grow with the corpus.

Defined results for odd rows: a null or empty text has no tokens; strings that
look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.perfect_hash import PerfectHash
from polarity.llm.shared import column
from polarity.llm.words import span_hashes
from polarity.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 250_000
_BLOCK_TEXTS = 200
# Pre-tokens up to this length are merged without a heap.
_SHORT_BYTES = 32
# Higher than any rank.
_NO_TOKEN = 1 << 31
_SPACE_AFTER_SPACE = re.compile(r"\s ").search


def _chunks(text: str) -> list[str]:
    """Cut a text at single spaces, where the split pattern always starts a pre-token.

    Only a space after other white space may belong to a longer pre-token; a
    text that has one stays whole, as does one with the mark used for cutting.
    """
    if "\0" in text or _SPACE_AFTER_SPACE(text):
        return [text]
    return text.replace(" ", "\0 ").split("\0")


def byte_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    if not tokens:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(t) for t in tokens])
    return span_hashes(np.frombuffer(b"".join(tokens) or b"\0", np.uint8), np.concatenate(([0], ends[:-1])), ends)


class Vocabulary:
    """Token bytes by rank; the rank is the token's id."""

    def __init__(self, source: bytes):
        self.source = source
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines())}
        self.tokens = list(ranks)
        self.whole = PerfectHash(byte_hashes(self.tokens))
        self.by_index = np.zeros(len(ranks), np.int64)
        self.by_index[self.whole.find(byte_hashes(self.tokens))] = np.arange(len(ranks))
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_byte = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {
            ranks[a] << 32 | ranks[b]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if (a := token[:i]) in ranks and (b := token[i:]) in ranks
        }
        # Rank of every pair of bytes, by ``first << 8 | second``; -1 if it is no token.
        self.byte_pairs = [ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]
        self.split = regex.compile(PATTERN).findall
        self.packed = [array("i", (ranks[self.tokens[i]],)).tobytes() for i in self.by_index]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __reduce__(self):
        return vocabulary, (self.source,)

    def merge(self, word: bytes) -> Sequence[int]:
        """Ids of a pre-token that is not a token itself."""
        return self.merge_short(word) if len(word) <= _SHORT_BYTES else self.merge_long(word)

    def merge_short(self, word: bytes) -> list[int]:
        """Merge by searching all pairs for the lowest rank each time, which is quickest for few of them."""
        pair, first, of_byte = self.pairs.get, self.byte_pairs, self.of_byte
        ids = [of_byte[b] for b in word]
        # The id that each part would form with the next one.
        joined = [rank if (rank := first[a << 8 | b]) >= 0 else _NO_TOKEN for a, b in zip(word, word[1:])]
        while joined and (rank := min(joined)) != _NO_TOKEN:
            i = joined.index(rank)
            ids[i] = rank
            del ids[i + 1], joined[i]
            if i < len(joined):
                joined[i] = pair(rank << 32 | ids[i + 1], _NO_TOKEN)
            if i:
                joined[i - 1] = pair(ids[i - 1] << 32 | rank, _NO_TOKEN)
        return ids

    def merge_long(self, word: bytes) -> tuple[int, ...]:
        """Merge with a heap of pairs, in time that grows little faster than the word."""
        pair, push, pop, n = self.pairs.get, heapq.heappush, heapq.heappop, len(word)
        shift = n.bit_length()
        mask = (1 << shift) - 1
        ids, before, after = [self.of_byte[b] for b in word], list(range(-1, n - 1)), list(range(1, n + 1))
        # The id that each part would form with the next one; a merged pair's id is its rank.
        first = self.byte_pairs
        joined = [first[a << 8 | b] for a, b in zip(word, word[1:])]
        joined.append(-1)
        heap = [rank << shift | i for i, rank in enumerate(joined) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            lowest = pop(heap)
            i, rank = lowest & mask, lowest >> shift
            if joined[i] != rank:
                continue
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone], joined[gone], joined[i], after[i] = rank, -1, -1, -1, right
            if right < n:
                before[right] = i
                if (new := pair(rank << 32 | ids[right], -1)) >= 0:
                    joined[i] = new
                    push(heap, new << shift | i)
            if left >= 0:
                joined[left] = new = pair(ids[left] << 32 | rank, -1)
                if new >= 0:
                    push(heap, new << shift | left)
        return tuple(i for i in ids if i >= 0)

    def resolve(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct pre-tokens, as int32 bytes: whole tokens at once, the others by merging."""
        new = [w.encode() for w in words]
        found: dict[str, bytes] = {}
        for text, word, index in zip(words, new, self.whole.find(byte_hashes(new)).tolist()):
            token = self.tokens[self.by_index[index]] if index >= 0 else None
            found[text] = self.packed[index] if token == word else array("i", self.merge(word)).tobytes()
        return found

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks and of their pre-tokens."""
        known, older = self.known, self.older
        known.update((c, older[c]) for c in chunks if c in older)
        parts = {c: self.split(c) for c in chunks if c not in older}
        words = {w for w in set(chain.from_iterable(parts.values())) if w not in known}
        known.update((w, older[w]) for w in words if w in older)
        known.update(self.resolve([w for w in words if w not in older]))
        for chunk, inside in parts.items():
            if len(inside) != 1:
                known[chunk] = b"".join(map(known.__getitem__, inside))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for at in range(0, len(texts), _BLOCK_TEXTS):
            parts = [_chunks(text) if text else [] for text in texts[at : at + _BLOCK_TEXTS]]
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            self._learn({c for c in set(chain.from_iterable(parts)) if c not in self.known})
            for part in parts:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, part)), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))


@lru_cache(maxsize=1)
def vocabulary(source: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content; a process keeps one and what it remembers."""
    return Vocabulary(source)


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as file:
        return vocabulary(file.read())


class Tokenizer:
    """Columns that encode texts and decode ids; the vocabulary is broadcast once (under 1 MB)."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        self.shared = shared = spark.sparkContext.broadcast(load_vocabulary(path))

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(list(shared.value.encode(list(batch))), dtype=object)

        @F.pandas_udf(T.BinaryType())
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([shared.value.decode(ids.tolist()) for ids in batch], dtype=object)

        def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), _BLOCK_TEXTS):
                    doc_id, texts = batch.slice(at, _BLOCK_TEXTS).columns
                    ids = list(shared.value.encode(texts.to_pylist()))
                    decoded = pa.array([shared.value.decode(own.tolist()) for own in ids], pa.binary())
                    yield pa.RecordBatch.from_arrays([doc_id, _id_lists(ids), decoded], ["doc_id", "ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """``ids`` of ``docs(doc_id, text)`` and the bytes ``decoded`` from them, in small blocks."""
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(self._round_trip, "doc_id long, ids array<int>, decoded binary")

    def with_ids(self, docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` of ``docs`` and the ``ids`` of each text, in small blocks."""
        shared = self.shared

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), _BLOCK_TEXTS):
                    *others, texts = batch.slice(at, _BLOCK_TEXTS).columns
                    ids = _id_lists(list(shared.value.encode(texts.to_pylist())))
                    yield pa.RecordBatch.from_arrays([*others, ids], [*keep, "ids"])

        kept = docs.select(*map(column, keep))
        schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
        return docs.select(*map(column, keep), column(text).alias("ids")).mapInArrow(encode, schema)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def tokenize(docs: DataFrame, text: str = "text", rank_file: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with the token ids of each text in ``ids`` (replaced if it exists)."""
    keep = [name for name in (docs.columns if keep is None else keep) if name != "ids"]
    return Tokenizer(docs.sparkSession, rank_file).with_ids(docs, text, keep)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return Tokenizer(spark).round_trip(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
