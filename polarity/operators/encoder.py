"""Document vectors from a user's own frozen encoder.

An encoder is any callable that takes token ids and an attention mask, both
``(rows, width)`` integer arrays, and returns one hidden vector per position,
``(rows, width, size)``.  It is loaded once per Python worker and sees batches of
sequences of similar length, padded to the longest of them.  A document's vector
is the one at the first position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.operators.scoring import loaded_model

Encoder = Callable[[np.ndarray, np.ndarray], np.ndarray]


def first_position_vectors(encoder: Encoder, sequences: list[np.ndarray], pad: int, batch_size: int) -> list[np.ndarray]:
    """The vector at position 0 of each sequence of ids, in the order given."""
    lengths = np.array([len(ids) for ids in sequences])
    order = np.argsort(lengths, kind="stable")
    out: list[np.ndarray] = [np.zeros(0)] * len(sequences)
    for start in range(0, len(order), batch_size):
        rows = order[start : start + batch_size]
        width = lengths[rows].max()
        mask = (np.arange(width) < lengths[rows, None]).astype(np.int64)
        ids = np.full(mask.shape, pad, np.int64)
        ids[mask == 1] = np.concatenate([sequences[row] for row in rows])
        for row, vector in zip(rows, np.asarray(encoder(ids, mask))[:, 0]):
            out[row] = vector.astype(float)
    return out


def embed_with_encoder(encoded: DataFrame, load_encoder: Callable[[], Encoder], pad: int, ids_col: str = "input_ids",
                       mask_col: str = "attention_mask", batch_size: int = 64) -> DataFrame:
    """``encoded`` with a ``vector`` in place of ids and mask; null where the ids are null.

    Padding is taken off first, so the width to which the ids are padded has no effect."""
    pickled = cloudpickle.dumps(load_encoder)

    @F.pandas_udf("array<double>")
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = loaded_model(pickled)
        for batch in batches:
            known = batch.notna().to_numpy()
            found = pd.Series([None] * len(batch), dtype=object)
            found[known] = pd.Series(first_position_vectors(encoder, list(batch[known]), pad, batch_size), found.index[known], dtype=object)
            yield found

    real = F.slice(ids_col, 1, F.aggregate(mask_col, F.lit(0), lambda n, x: n + x))
    others = [c for c in encoded.columns if c not in (ids_col, mask_col)]
    return encoded.select(*others, vectors(real).alias("vector"))


def as_sparse(vectors: DataFrame) -> DataFrame:
    """Dense ``vector`` columns as the ``indices`` and ``values`` that the trainers take."""
    indices = F.transform("vector", lambda _, i: i)
    return vectors.withColumn("indices", indices).withColumnRenamed("vector", "values")


class PositionMixer:
    """A small encoder without learned weights, to try out a workflow before a real one is at hand.

    Each position sees all real tokens, weighted by a residue of their ids and their distance.
    """

    SIZE, MODULUS = 8, 97

    def __call__(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        rows, width = ids.shape
        factors = (ids[:, :, None] + 1) * np.arange(2, self.SIZE + 2) * mask[:, :, None] % self.MODULUS
        factors = factors.transpose(1, 0, 2).reshape(width, rows * self.SIZE)
        out = np.empty((width, rows * self.SIZE))
        # Residues fit a byte.  From one position to the next, every distance changes
        # by one, so each residue changes by its factor: down ahead, up behind.
        residues = (factors * np.arange(1, width + 1)[:, None] % self.MODULUS).astype(np.uint8)
        change = (-factors % self.MODULUS).astype(np.uint8)
        modulus, total = np.uint8(self.MODULUS), np.min_scalar_type(self.MODULUS * width)
        for i in range(width):
            out[i] = residues.sum(axis=0, dtype=total)
            change[i] = factors[i]
            residues += change
            # Below the modulus, the difference wraps around to a larger number.
            np.minimum(residues, residues - modulus, out=residues)
        out = out.reshape(width, rows, self.SIZE).transpose(1, 0, 2)
        return out / (self.MODULUS * mask.sum(axis=1)[:, None, None])
