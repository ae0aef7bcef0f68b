"""Log metrics, experiment tables, gate and registry, notifications."""

import pytest
from polarity.operators import runs as R
from polarity.plans import files as PF
from polarity.plans import tracking as P
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (P.scraped_metrics, P.SCRAPED_METRICS_SQL),
    (P.extract_metrics_by_patterns, P.DECLARED_METRICS_SQL),
    (P.metric_series, P.METRIC_SERIES_SQL),
    (P.trial_components, P.TRIAL_COMPONENTS_SQL),
    (P.run_parameters, P.RUN_PARAMETERS_SQL),
    (P.quality_gate, P.QUALITY_GATE_SQL),
    (P.registry_current_status, P.REGISTRY_STATE_SQL),
    (P.approved_model, P.APPROVED_MODEL_SQL),
    (PF.decode_file_events, PF.DECODE_FILE_EVENTS_SQL),
    (PF.reconcile_completed_inputs, PF.RECONCILE_SQL),
    (P.best_trial_per_tuning_job, P.BEST_TRIAL_SQL),
    (P.best_run_per_experiment, P.BEST_RUN_SQL),
    (P.register_models, P.REGISTER_MODELS_SQL),
    (P.experiment_analytics, P.EXPERIMENT_ANALYTICS_SQL),
])
def test_against_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_log_value_forms(spark):
    lines = ["{'loss': 0.69, 'learning_rate': 4.5e-05, 'epoch': 1}", "{'eval_loss': -0.5, 'eval_f1': nan}",
             "{'learning_rate': 5e-05}"]
    logs = spark.createDataFrame([("r", i, x) for i, x in enumerate(lines)], "run_id string, ts long, line string")
    ours = {(r.ts, r.metric_name): r.value for r in R.scrape_metrics(logs).collect()}
    assert ours == {(0, "loss"): 0.69, (0, "learning_rate"): 4.5e-05, (0, "epoch"): 1.0,
                    (1, "eval_loss"): -0.5, (2, "learning_rate"): 5e-05}
    declared = {(r.ts, r.metric_name): r.value for r in R.extract_metrics(logs, R.declared_definitions()).collect()}
    assert declared == {(0, "loss"): 0.69, (0, "learning_rate"): 4.5, (2, "learning_rate"): 5e-05}


def test_gate_thresholds(spark):
    report = '{"binary_classification_metrics": {"accuracy": {"value": 0.75, "standard_deviation": "NaN"}}}'
    bad = ['{"binary_classification_metrics": {"accuracy": {"value": "0.9"}}}', '{"binary_', '{}']
    rows = [("good", 1, report)] + [(f"bad{i}", 1, b) for i, b in enumerate(bad)]
    df = spark.createDataFrame(rows, "run_id string, written_at long, report string")
    for t, want in ((0, True), (0.75, True), (0.76, False)):
        got = {r.run_id: r.passed for r in R.quality_gate(df, t).collect()}
        assert got["good"] is want and not any(got[f"bad{i}"] for i in range(3))


def test_registry_order_and_idempotent_registration(spark):
    ev = spark.createDataFrame(
        [(1, "g", 1, "r1", 1, "PendingManualApproval", "p1"), (2, "g", 1, "r1", 2, "approved", "p1"),
         (3, "g", 2, "r2", 3, "PendingManualApproval", "p2"), (4, "g", 2, "r2", 4, "APPROVED", "p2"),
         (5, "g", 3, "r3", 5, "PendingManualApproval", "p3"), (5, "g", 3, "r3", 5, "PendingManualApproval", "p3")],
        "event_id long, model_group string, version int, run_id string, event_time long, status string, model_path string")
    state = R.registry_state(ev)
    assert R.approved_models(state).collect()[0].version == 2
    assert R.approved_models(state, "oldest").collect()[0].version == 1
    gate = spark.createDataFrame([("r1", 0.9, True, 1, "{}"), ("r9", 0.8, True, 2, "{}"), ("r8", 0.8, True, 2, "{}")],
                                 "run_id string, accuracy double, passed boolean, written_at long, report string")
    new = R.next_versions(gate, ev, "g").collect()
    assert sorted((r.run_id, r.version) for r in new) == [("r8", 4), ("r9", 5)]


def test_registry_feed_in_parts_equals_one_pass(spark, tables, scratch):
    import os
    feed = spark.read.parquet(os.path.join(tables, "model_packages.parquet"))
    odd, even = feed.where("event_id % 2 = 1"), feed.where("event_id % 2 = 0")
    rows = lambda state: sorted(map(tuple, state.collect()))
    path = os.path.join(scratch, "registry_parts")
    for part in (even, odd, even):
        merged = P.apply_registry_feed(spark, part, path)
    assert rows(merged) == rows(R.registry_state(feed))


def test_format_results_lines(spark, tables):
    rows = P.format_results(spark, tables).collect()
    assert rows
    for r in rows:
        assert r.line.startswith(r.key + " = ")
        float(r.line.split(" = ")[1])
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.line_no, r.key))
    for keys in by_run.values():
        keys.sort()
        assert [k for _, k in keys] == sorted(k for _, k in keys)


def test_analytics_and_leaderboards(spark, tables):
    assert P.experiment_analytics(spark, tables).count() > 0
    best = P.best_run_per_experiment(spark, tables).collect()
    assert best and all(r.runs >= 1 for r in best)


def test_register_twice_adds_nothing(spark, tables, scratch):
    import os
    registry = os.path.join(scratch, "registry")
    first = P.register_models(spark, tables, registry_path=registry).collect()
    second = P.register_models(spark, tables, registry_path=registry).collect()
    assert first and not second
    assert spark.read.parquet(registry).count() == len(first)


def test_format_results_matches_python_repr(spark, tables):
    con = duck(tables)
    rows = con.execute(f"""
        WITH s AS ({P.SCRAPED_METRICS_SQL}),
          f AS (SELECT run_id, metric_name AS key, arg_max(value, (ts, value)) AS value FROM s
                WHERE starts_with(metric_name, 'eval_') OR metric_name = 'epoch' GROUP BY ALL)
        SELECT * FROM f WHERE run_id IN (SELECT run_id FROM f WHERE starts_with(key, 'eval_'))""").fetchall()
    want = {}
    for run, key, value in rows:
        want.setdefault(run, []).append((key, f"{key} = {value!r}"))
    expected = {(run, i + 1, line) for run, items in want.items() for i, (_, line) in enumerate(sorted(items))}
    got = {(r.run_id, r.line_no, r.line) for r in P.format_results(spark, tables).collect()}
    assert got == expected
