"""Words, word hashes and shingle hashes of many texts at once, with numpy.

Texts are handled as UTF-8 bytes in blocks of a quarter of a megabyte (or one text,
if it is longer), so memory follows the block and not the table.  The arrays made for
a block take up to forty times its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def alphanumeric_folding() -> np.ndarray:
    """Byte table: digits, letters (A-Z lower-cased) and all non-ASCII bytes make words."""
    fold = np.zeros(256, np.uint8)
    for byte in range(256):
        if chr(byte) in "0123456789abcdefghijklmnopqrstuvwxyz" or byte >= 0x80:
            fold[byte] = byte
        elif chr(byte) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
            fold[byte] = byte + 32
    return fold


WORDS = alphanumeric_folding()


@dataclass
class WordBlock:
    """The words of texts ``first .. first + n_texts - 1`` of a batch.

    ``starts``/``ends`` are byte offsets inside ``data``, ``text`` is each
    word's text (counted from ``first``) and ``bounds[i]:bounds[i + 1]`` are
    the words of text ``i``.
    """

    first: int
    n_texts: int
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes at any place."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverses[starts])


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of texts of at most ``limit`` bytes (a longer text runs alone)."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def word_blocks(texts: Sequence[bytes | None], fold: np.ndarray = WORDS,
                limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Find and hash the words of every text; ``fold`` maps bytes, 0 separates words."""
    for first, run in blocks(texts, limit):
        data = fold[np.frombuffer(b"\n".join(run) + b"\n", np.uint8)]
        lengths = np.fromiter((len(t) + 1 for t in run), np.int64, len(run))
        text_ends = np.cumsum(lengths)
        data[text_ends - 1] = 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (data != 0).view(np.int8)))))
        starts, ends = edges[::2], edges[1::2]
        bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
        text = np.repeat(np.arange(len(run)), np.diff(bounds))
        yield WordBlock(first, len(run), data, text_ends - lengths, starts, ends,
                        span_hashes(data, starts, ends), text, bounds)


def _runs(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of all runs of ``size`` words; a shorter text is one run."""
    counts = np.diff(block.bounds)
    take = np.minimum(counts[block.text], size)
    first = np.flatnonzero(block.bounds[1:][block.text] - np.arange(len(take)) >= take)
    return first, take[first]


def shingle_hashes(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each run's text, in text order.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    words = np.concatenate((block.hashes, np.zeros(size - 1, np.uint64)))
    first, take = _runs(block, size)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        here = np.where(k < take, words[first + k], np.uint64(0))
        total = total * np.uint64(0x2545F4914F6CDD1D) + here
    return mix64(total), block.text[first]


def shingle_bytes(block: WordBlock, size: int) -> np.ndarray:
    """Bytes in the words of each run that ``shingle_hashes`` returns."""
    first, take = _runs(block, size)
    before = np.concatenate(([0], np.cumsum(block.ends - block.starts)))
    return before[first + take] - before[first]
