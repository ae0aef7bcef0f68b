"""Label errors, comparison with the approved model, and model lineage."""

import pytest

from polarity.operators import audit
from polarity.plans import audit as jobs
from tests.conftest import assert_same


@pytest.mark.parametrize("job,sql", [
    (jobs.find_label_errors, jobs.LABEL_ERRORS_SQL),
    (jobs.compare_to_approved_model, jobs.COMPARE_TO_APPROVED_SQL),
    (jobs.trace_model_lineage, jobs.MODEL_LINEAGE_SQL),
    (jobs.explain_model_errors, jobs.ERROR_WORDS_SQL),
])
def test_against_sql(spark, tables, job, sql):
    assert job(spark, tables).count() > 0
    assert_same(job(spark, tables), tables, sql)


def test_half_of_the_runs_is_no_majority(spark):
    clean = spark.createDataFrame([(1, "train", 1, "a"), (2, "test", 0, "b"), (3, "test", 0, "c")],
                                  "review_id long, split string, label int, text string")
    outputs = spark.createDataFrame(
        [("r1", 1, 0.2, 0), ("r2", 1, 0.9, 1), ("r1", 2, 0.8, 1), ("r2", 2, None, None), ("r1", 9, 0.8, 1)],
        "run_id string, review_id long, score double, prediction int")
    found = audit.label_errors(clean, outputs).collect()
    assert [(r.review_id, r.runs, r.against, r.mean_score) for r in found] == [(2, 1, 1, 0.8)]


def test_versions_without_shared_reviews_or_approval(spark):
    state = spark.createDataFrame(
        [("g", 1, "old", "Approved"), ("g", 2, "new", "Rejected"), ("g", 3, "old", "Rejected"), ("h", 1, "new", "Rejected")],
        "model_group string, version int, run_id string, status string")
    outputs = spark.createDataFrame([("old", 1, 1), ("new", 2, 1)], "run_id string, review_id long, prediction int")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "review_id long, label int")
    rows = audit.compare_to_approved(state, state.where("status = 'Approved'"), outputs, labels).collect()
    assert [tuple(r) for r in rows] == [("g", 2, "new", "Rejected", 1, 0, 0, 0, 0, 0)]


def test_lineage_of_an_unlinked_run(spark):
    state = spark.createDataFrame([("g", 1, "gone", "Approved"), ("g", 2, "t", None)],
                                  "model_group string, version int, run_id string, status string")
    linked = spark.createDataFrame(
        [("e", "a", "t", "Training"), ("e", "a", "p", "Processing"), ("f", "a", "q", "Processing")],
        "experiment string, trial string, component_id string, job_type string")
    parameters = spark.createDataFrame([("p", {"ratio": "0.2"}), ("q", {"ratio": "0.3"}), ("gone", {"x": None})],
                                       "component_id string, params map<string,string>")
    rows = {r.run_id: r for r in audit.model_lineage(state, linked, parameters).collect()}
    assert rows["gone"].experiments == [] and rows["gone"].params == {"gone": {"x": None}}
    assert rows["t"].experiments == ["e"] and rows["t"].preprocessing == ["p"] and rows["t"].params == {"p": {"ratio": "0.2"}}


def test_error_words_count_once_per_review(spark):
    outputs = spark.createDataFrame([("r", 1, 1, 0), ("r", 2, 1, 1), ("r", 3, 0, 0), ("r", 4, 0, 1), ("r", 5, 0, 1)],
                                    "run_id string, review_id long, label int, prediction int")
    texts = spark.createDataFrame([(1, "Bad bad é1"), (2, "bad"), (3, "..."), (4, None)], "review_id long, text string")
    rows = {r.word: (r.reviews, r.wrong, round(r.expected, 9)) for r in audit.error_words(outputs, texts).collect()}
    assert rows == {"bad": (2, 1, round(2 / 3, 9)), "é1": (1, 1, round(1 / 3, 9))}
