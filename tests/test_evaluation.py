"""Evaluation operators: the worked example and DuckDB oracles over run_outputs."""

from fractions import Fraction as Fr

import pytest

from polarity.operators import metrics as M

LABELS = [1, 1, 1, 0, 1, 0, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.55, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def example(spark):
    rows = [("r", i + 1, y, s, 1 if s > 0.5 else 0) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "run_id string, review_id long, label int, score double, prediction int")


def close(a, b):
    return abs(a - float(b)) < 1e-12


def test_example_counts_and_metrics(example):
    m = M.with_binary_metrics(M.confusion_counts(example)).collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn) == (4, 2, 1, 5)
    assert close(m.accuracy, Fr(3, 4)) and close(m.precision, Fr(2, 3))
    assert close(m.recall, Fr(4, 5)) and close(m.f1, Fr(8, 11))
    assert close(m.prediction_auc, Fr(53, 70))


def test_example_class_report(example):
    rep = {r.row_name: r for r in M.class_report(example).collect()}
    assert close(rep["0"].precision, Fr(5, 6)) and close(rep["0"].recall, Fr(5, 7))
    assert close(rep["0"].f1_score, Fr(10, 13))
    assert close(rep["macro avg"].f1_score, Fr(107, 143))
    assert close(rep["weighted avg"].f1_score, Fr(215, 286))
    assert rep["1"].support == 5 and rep["0"].support == 7 and rep["macro avg"].support == 12


def test_example_curves(example):
    roc = sorted(M.roc_curve(example).collect(), key=lambda r: r.point_no)
    assert [r.point_no for r in roc] == list(range(1, 8))
    for r, f, t in zip(roc, [0, 0, 0, Fr(1, 7), Fr(3, 7), Fr(3, 7), 1], [0, Fr(1, 5), Fr(3, 5), Fr(4, 5), Fr(4, 5), 1, 1]):
        assert close(r.fpr, f) and close(r.tpr, t)
    pr = sorted(M.pr_curve(example).collect(), key=lambda r: r.point_no)
    want_p = [Fr(5, 8), Fr(4, 7), Fr(2, 3), Fr(4, 5), 1, 1, 1, 1]
    want_r = [1, Fr(4, 5), Fr(4, 5), Fr(4, 5), Fr(3, 5), Fr(2, 5), Fr(1, 5), 0]
    assert len(pr) == 8
    for r, p, rc in zip(pr, want_p, want_r):
        assert close(r.precision, p) and close(r.recall, rc)
    auc = M.ranking_auc(example).collect()[0]
    assert close(auc.ranking_auc, Fr(9, 10)) and auc.rows == 12
    approx = M.approx_ranking_auc(example).collect()[0]
    assert abs(approx.auc - 0.9) <= 0.005


def test_edge_cases(spark):
    one_class = spark.createDataFrame([("a", 1, 1, 0.3, 0), ("a", 2, 1, 0.7, 1)],
                                      "run_id string, review_id long, label int, score double, prediction int")
    assert M.ranking_auc(one_class).collect()[0].ranking_auc is None
    assert M.roc_curve(one_class).count() == 0
    equal = spark.createDataFrame([("a", i, i % 2, 0.5, 0) for i in range(6)],
                                  "run_id string, review_id long, label int, score double, prediction int")
    assert close(M.ranking_auc(equal).collect()[0].ranking_auc, 0.5)
    m = M.with_binary_metrics(M.confusion_counts(equal)).collect()[0]
    assert m.precision == 0.0 and m.f1 == 0.0
    empty = equal.limit(0)
    assert M.roc_curve(empty).count() == 0 and M.ranking_auc(empty).count() == 0


def test_bucketed_running_matches_plain_window(spark):
    """Running totals across many buckets equal a brute-force cumulative sum."""
    import random
    rnd = random.Random(7)
    rows = [("g%d" % (i % 3), float(rnd.randint(0, 400)), rnd.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, s double, v long").groupBy("g", "s").sum("v") \
        .withColumnRenamed("sum(v)", "v")
    got = {(r.g, r.s): (r.cum_v, r.position, r.next_v) for r in M.ordered_running(df, ["g"], "s", ["v"], buckets=16).collect()}
    for g in ("g0", "g1", "g2"):
        pts = sorted(((r.s, r.v) for r in df.filter(df.g == g).collect()), reverse=True)
        cum = 0
        for i, (s, v) in enumerate(pts):
            cum += v
            nxt = pts[i + 1][1] if i + 1 < len(pts) else None
            assert got[(g, s)] == (cum, i + 1, nxt)
