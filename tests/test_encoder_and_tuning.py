"""User encoders, learning-rate schedules, and splits by boundary keys.  Sequences and ids are made up for the tests."""

import hashlib
import math
import random
import time

import numpy as np
import pytest

from polarity.operators import corpus as C
from polarity.operators import encoder as EN
from polarity.plans import training as T


def _plain_vector(ids):
    return [sum((t + 1) * (j + 2) * (k + 1) % 97 for k, t in enumerate(ids)) / 97 / len(ids) for j in range(8)]


def test_vectors_do_not_depend_on_batches_or_padding(spark):
    r = random.Random(1)
    sequences = {i: [2, *r.choices(range(5, 900), k=r.choice([0, 1, 7, 40, 90])), 3] for i in range(60)}
    sequences[61] = sequences[1]
    for width, batch_size, partitions in ((0, 64, 1), (100, 7, 5)):
        rows = [(i, ids + [0] * max(0, width - len(ids)), [1] * len(ids) + [0] * max(0, width - len(ids))) for i, ids in sequences.items()]
        r.shuffle(rows)
        table = spark.createDataFrame([*rows, (99, None, None)], "id long, input_ids array<int>, attention_mask array<int>").repartition(partitions)
        got = {row["id"]: row["vector"] for row in EN.embed_with_encoder(table, EN.PositionMixer, 0, batch_size=batch_size).collect()}
        assert got.pop(99) is None and got[61] == got[1]
        assert all(np.allclose(got[i], _plain_vector(ids), atol=1e-12) for i, ids in sequences.items()) and len(got) == 61


def test_encoder_returns_a_vector_for_every_position():
    ids, mask = np.array([[4, 9, 7, 0]]), np.array([[1, 1, 1, 0]])
    hidden = EN.PositionMixer()(ids, mask)
    want = [[sum((t + 1) * (j + 2) * (abs(i - k) + 1) % 97 for k, t in enumerate([4, 9, 7])) / 97 / 3 for j in range(8)] for i in range(4)]
    assert np.allclose(hidden[0], want)


def test_encoder_takes_long_sequences_quickly():
    r = np.random.default_rng(5)
    ids, mask = r.integers(5, 900, (64, 512)), np.ones((64, 512), np.int64)
    began = time.process_time()
    hidden = EN.PositionMixer()(ids, mask)
    assert time.process_time() - began < 0.5
    distance = np.abs(np.arange(512)[:, None] - np.arange(512)) + 1
    want = ((ids[7] + 1) * 3 * distance % 97).sum(axis=1) / 97 / 512
    assert np.allclose(hidden[7, :, 1], want)


def _in_order(ids, seed=42):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


@pytest.mark.parametrize("few", [1, 10_000])
def test_split_marks_exact_numbers_of_rows(spark, monkeypatch, few):
    monkeypatch.setattr(C, "BOUNDARY_ROWS", few)  # also with keys that must be narrowed down to the last digit
    ids = random.Random(2).sample(range(10**6), 1003)
    split = C.train_test_split(spark.createDataFrame([(i,) for i in ids], "review_id long"), 0.2, validation_size=0.2)
    got = {row["review_id"]: row["split"] for row in split.collect()}
    n_test = math.ceil(len(ids) / 5)
    n_validation = math.ceil((len(ids) - n_test) / 5)
    assert [got[i] for i in _in_order(ids)] == ["test"] * n_test + ["validation"] * n_validation + ["train"] * (len(ids) - n_test - n_validation)


def test_no_text_moves_for_a_split(spark, capsys):
    table = spark.createDataFrame([(i, "text") for i in range(10)], "review_id long, text string")
    C.train_test_split(table).explain()
    assert "Exchange" not in capsys.readouterr().out
