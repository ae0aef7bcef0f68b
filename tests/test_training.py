"""Learning jobs: held-out ranking AUC, solver optimality, calibration,
probabilities, loss trends, reproducibility and model round trips."""

import math

import pytest
from pyspark.sql import functions as F

from polarity.operators import metrics as M
from polarity.plans import training as T
from polarity.session import work_dir


def auc(df, score_col):
    scored = df.select("label", F.col(score_col).alias("score")).withColumn("run_id", F.lit("x"))
    return M.ranking_auc(scored).collect()[0].ranking_auc


@pytest.fixture(scope="module")
def vectors(spark, tables):
    return T.hashed_splits(spark, tables, work_dir(spark, "test-vectors"))


def test_embedding_is_unit_binary(spark, small_tables):
    for r in T.embed_hashed(spark, small_tables).collect():
        assert r.indices == sorted(set(r.indices))
        if r.indices:
            assert abs(sum(v * v for v in r.values) - 1.0) < 1e-9


def test_calibration(spark, tables):
    rows = T.calibrate_margins(spark, tables).collect()
    rows.sort(key=lambda r: r.margin)
    p1 = [r.probability[1] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(p1, p1[1:]))
    assert all(abs(sum(r.probability) - 1) < 1e-12 for r in rows)
    share = sum(r.label for r in rows) / len(rows)
    assert abs(sum(p1) / len(p1) - share) <= 0.05
    logloss = -sum(math.log(p if r.label else 1 - p) for r, p in zip(rows, p1)) / len(rows)
    base = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert logloss < base


def test_softmax_head(spark, tables):
    rows = T.train_softmax_head(spark, tables).collect()
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in rows)
    df = T.train_softmax_head(spark, tables).withColumn("p1", F.get("probability", 1))
    assert auc(df, "p1") >= 0.85


def test_epochs_reduce_loss_and_repeat(spark, tables):
    first = T.train_epochs(spark, tables).orderBy("epoch").collect()
    again = T.train_epochs(spark, tables).orderBy("epoch").collect()
    assert first[2].train_loss < first[0].train_loss
    assert [r.asDict() for r in first] == [r.asDict() for r in again]


def test_unknown_parameters_rejected(spark, tables):
    with pytest.raises(ValueError):
        T.train_transformer_classifier(spark, tables, batch_size=16)


def test_transformer_classifier(spark, tables):
    rows = T.train_transformer_classifier(spark, tables).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [1, 2, 3] and rows[2].loss < rows[0].loss


def test_tuning_draws(spark, tables):
    a, b = T.draw_trials(2, 7), T.draw_trials(2, 7)
    assert a == b
    assert all(0.001 <= d["learning_rate"] <= 0.1 and d["batch_size"] in (32, 64) for d in a)
    trials = T.tune_hyperparameters(spark, tables).collect()
    assert sum(r.is_best for r in trials) == 1
    best = min(trials, key=lambda r: (r.objective, r.trial_id))
    assert best.is_best


def test_round_trip(spark, tables):
    rows = T.model_round_trip(spark, tables).collect()
    assert rows and all(r.same for r in rows)
