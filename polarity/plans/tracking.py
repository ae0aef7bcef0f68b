"""Jobs over job logs, experiment tracking tables and the model registry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import runs as R
from polarity.session import work_dir
from polarity.sources.reports import write_text_lines
from polarity.sources.tables import read_table

SERIES_METRICS = ("loss", "eval_loss", "eval_accuracy")


def _logs(spark, tables_dir):
    return read_table(spark, tables_dir, "job_logs")


def scraped_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scrape_metrics(_logs(spark, tables_dir))


def scrape_training_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten training/evaluation metrics of every log line, written as a
    metric table partitioned by run and returned from that table."""
    out = os.path.join(work_dir(spark, "scrape_training_metrics"), "metrics")
    # Rows of one run are spread over several tasks, so that a long run is not
    # written by one of them.
    spread = F.pmod(F.xxhash64("ts", "metric_name"), F.lit(8))
    (scraped_metrics(spark, tables_dir).repartition("run_id", spread)
     .write.mode("overwrite").partitionBy("run_id").parquet(out))
    metrics = scraped_metrics(spark, tables_dir)
    return spark.read.schema(metrics.schema).parquet(out).select("run_id", "ts", "metric_name", "value")


def extract_metrics_by_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric rows from the patterns the training jobs declare (group 1 as value)."""
    return R.extract_metrics(_logs(spark, tables_dir), R.declared_definitions())


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, eval_loss and eval_accuracy per run over time, same-instant values averaged."""
    return R.metric_series(scraped_metrics(spark, tables_dir), names=SERIES_METRICS)


def format_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final eval metrics and epoch of each run as sorted 'key = value' lines;
    one results text file per run is written."""
    lines = R.result_lines(R.final_results(scraped_metrics(spark, tables_dir)))
    out = os.path.join(work_dir(spark, "format_results"), "results")
    write_text_lines(lines, out, key="run_id", order_col="line_no")
    return lines


def trial_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job runs attached to the trials and experiments that use them."""
    return R.trial_components(read_table(spark, tables_dir, "trial_links"),
                              read_table(spark, tables_dir, "components"))


def run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every logged parameter per component."""
    return R.run_parameters(read_table(spark, tables_dir, "param_log"))


def experiment_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide row per tracked component link: parameters and metric statistics."""
    return R.experiment_analytics(read_table(spark, tables_dir, "components"),
                                  read_table(spark, tables_dir, "trial_links"),
                                  read_table(spark, tables_dir, "param_log"),
                                  scraped_metrics(spark, tables_dir))


def best_trial_per_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuning job, the training component with the lowest final eval_loss."""
    return R.best_trial_per_tuning_job(read_table(spark, tables_dir, "components"),
                                       scraped_metrics(spark, tables_dir))


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard: most accurate training run of each experiment."""
    return R.best_run_per_experiment(read_table(spark, tables_dir, "eval_reports"),
                                     read_table(spark, tables_dir, "trial_links"),
                                     read_table(spark, tables_dir, "components"),
                                     read_table(spark, tables_dir, "param_log"))


def quality_gate(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Accuracy of each run's latest report and whether it reaches the threshold."""
    return R.quality_gate(read_table(spark, tables_dir, "eval_reports"), threshold).select(
        "run_id", "accuracy", "passed")


def apply_registry_feed(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Add a part of the change feed to the registry at ``path`` and return the
    current state of every package in it.  The registry keeps one row per event,
    so parts may come in any order and more than once."""
    from polarity.sources.registry import upsert_state
    events = upsert_state(spark, feed.dropDuplicates(["event_id"]), path, keys=["event_id"])
    return R.registry_state(events)


def registry_current_status(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Current state of every model package after the feed was merged into the
    registry at ``registry_path`` (a fresh one by default)."""
    path = registry_path or os.path.join(work_dir(spark, "registry_current_status"), "registry")
    return apply_registry_feed(spark, read_table(spark, tables_dir, "model_packages"), path)


def approved_model(spark: SparkSession, tables_dir: str, order: str = "newest") -> DataFrame:
    """Per group, the approved package scoring should use."""
    state = R.registry_state(read_table(spark, tables_dir, "model_packages"))
    return R.approved_models(state, order)


def register_models(spark: SparkSession, tables_dir: str, group: str | None = None,
                    threshold: float = 0.0, registry_path: str | None = None) -> DataFrame:
    """Register every run that passed the gate as the next version of a group
    (by default the group with most events), pending manual approval.  The new
    packages, with their reports, are appended to the registry table at
    ``registry_path`` (a fresh one by default); runs already in the change feed
    or in that table are skipped, so applying the job twice adds nothing."""
    from polarity.sources.registry import append_packages, read_packages
    events = read_table(spark, tables_dir, "model_packages")
    group = group or R.busiest_group(events)
    path = registry_path or os.path.join(work_dir(spark, "register_models"), "registry")
    known = events.select("model_group", "version", "run_id")
    appended = read_packages(spark, path)
    if appended is not None:
        known = known.unionByName(appended.select("model_group", "version", "run_id"))
    gate = R.quality_gate(read_table(spark, tables_dir, "eval_reports"), threshold)
    new = R.next_versions(gate, known, group)
    staged = os.path.join(work_dir(spark, "register_models_batch"), "new")
    new.write.mode("overwrite").parquet(staged)
    new = spark.read.parquet(staged)
    append_packages(new, path)
    return new.select("model_group", "version", "run_id", "status", "accuracy")


# DuckDB oracles.

_LOG_METRICS_SQL = """
  d AS (SELECT DISTINCT * FROM job_logs),
  n(metric_name) AS (VALUES ('loss'), ('learning_rate'), ('epoch'), ('eval_loss'), ('eval_accuracy'),
                     ('eval_f1'), ('eval_precision'), ('eval_recall'), ('eval_runtime'),
                     ('eval_samples_per_second')),
  m AS (SELECT run_id, ts, metric_name,
               TRY_CAST(regexp_extract(line, '''' || metric_name || ''': ([-+]?\\d+(\\.\\d+)?([eE][-+]?\\d+)?)', 1) AS DOUBLE) AS value
        FROM d, n)"""

SCRAPED_METRICS_SQL = f"WITH {_LOG_METRICS_SQL} SELECT run_id, ts, metric_name, value FROM m WHERE value IS NOT NULL"

DECLARED_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_logs),
  n(metric_name) AS (VALUES ('loss'), ('learning_rate'), ('epoch'), ('eval_loss'), ('eval_accuracy'),
                     ('eval_f1'), ('eval_precision'), ('eval_recall'), ('eval_runtime'),
                     ('eval_samples_per_second')),
  m AS (SELECT run_id, ts, metric_name,
               TRY_CAST(regexp_extract(line, '''' || metric_name || ''': ([0-9]+(.|e\\-)[0-9]+),?', 1) AS DOUBLE) AS value
        FROM d, n)
SELECT run_id, ts, metric_name, value FROM m WHERE value IS NOT NULL"""

METRIC_SERIES_SQL = f"""
WITH {_LOG_METRICS_SQL}
SELECT run_id, metric_name, ts, avg(value) AS value FROM m
WHERE value IS NOT NULL AND metric_name IN ('loss', 'eval_loss', 'eval_accuracy')
GROUP BY run_id, metric_name, ts"""

TRIAL_COMPONENTS_SQL = """
WITH l AS (SELECT experiment, trial, component_id,
                  arg_min(display_name, (linked_at, display_name)) AS display_name, min(linked_at) AS linked_at
           FROM trial_links GROUP BY ALL)
SELECT experiment, trial, component_id, l.display_name, linked_at, job_type, family, status, created_at, ended_at
FROM l JOIN components USING (component_id)"""

RUN_PARAMETERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM param_log)
SELECT component_id, name, arg_max({'v': value, 't': logged_at}, seq).v AS value,
       arg_max(logged_at, seq) AS logged_at, count(*) AS writes
FROM d GROUP BY component_id, name"""

QUALITY_GATE_SQL = """
WITH r AS (SELECT run_id, arg_max(report, (written_at, report)) AS report FROM eval_reports GROUP BY run_id),
  v AS (SELECT run_id, CASE WHEN json_valid(report)
            AND json_type(report, '$.binary_classification_metrics.accuracy.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN json_extract(report, '$.binary_classification_metrics.accuracy.value')::DOUBLE END AS accuracy
        FROM r)
SELECT run_id, accuracy, coalesce(accuracy >= 0, false) AS passed FROM v"""

REGISTRY_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, model_group, version, run_id, event_time, model_path,
                  CASE lower(trim(status)) WHEN 'pendingmanualapproval' THEN 'PendingManualApproval'
                       WHEN 'approved' THEN 'Approved' WHEN 'rejected' THEN 'Rejected' END AS status
           FROM model_packages)
SELECT model_group, version, arg_min(run_id, (event_time, event_id)) AS run_id,
       arg_min(model_path, (event_time, event_id)) AS model_path, min(event_time) AS registered_at,
       arg_max(status, (event_time, event_id)) AS status, max(event_time) AS status_at, count(*) AS events
FROM e GROUP BY model_group, version"""

APPROVED_MODEL_SQL = f"""
WITH s AS ({REGISTRY_STATE_SQL})
SELECT model_group, arg_max(version, (registered_at, version)) AS version,
       arg_max(run_id, (registered_at, version)) AS run_id, arg_max(model_path, (registered_at, version)) AS model_path
FROM s WHERE status = 'Approved' GROUP BY model_group"""

BEST_TRIAL_SQL = f"""
WITH {_LOG_METRICS_SQL},
  e AS (SELECT run_id AS component_id, arg_max(value, (ts, -value)) AS objective FROM m
        WHERE metric_name = 'eval_loss' AND value IS NOT NULL GROUP BY run_id),
  c AS (SELECT tuning_job, component_id, objective FROM components JOIN e USING (component_id)
        WHERE tuning_job IS NOT NULL)
SELECT tuning_job, arg_min(component_id, (objective, component_id)) AS component_id, min(objective) AS objective,
       count(*) AS candidates
FROM c GROUP BY tuning_job"""

_GATE_SQL = """
  latest AS (SELECT run_id, arg_max({'r': report, 'w': written_at}, (written_at, report)) AS x FROM eval_reports
             GROUP BY run_id),
  gate AS (SELECT run_id, x.w AS written_at,
                  CASE WHEN json_valid(x.r) AND json_type(x.r, '$.binary_classification_metrics.accuracy.value')
                            IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                       THEN json_extract(x.r, '$.binary_classification_metrics.accuracy.value')::DOUBLE END AS accuracy
           FROM latest)"""

BEST_RUN_SQL = f"""
WITH {_GATE_SQL},
  tr AS (SELECT component_id AS run_id, family FROM components WHERE job_type = 'Training'),
  ex AS (SELECT DISTINCT experiment, component_id AS run_id FROM trial_links),
  c AS (SELECT experiment, run_id, family, accuracy FROM ex JOIN tr USING (run_id) JOIN gate USING (run_id)
        WHERE accuracy IS NOT NULL),
  best AS (SELECT experiment, arg_min({{'run': run_id, 'fam': family, 'acc': accuracy}}, (-accuracy, run_id)) AS b,
                  count(*) AS runs FROM c GROUP BY experiment),
  d AS (SELECT DISTINCT * FROM param_log),
  cur AS (SELECT component_id, name, arg_max({{'v': value}}, seq).v AS value FROM d GROUP BY component_id, name),
  pm AS (SELECT component_id, map_from_entries(list({{'k': name, 'v': value}})) AS params FROM cur GROUP BY component_id)
SELECT experiment, b.run AS run_id, b.fam AS family, b.acc AS accuracy, runs, coalesce(params, MAP {{}}) AS params
FROM best LEFT JOIN pm ON pm.component_id = b.run"""

REGISTER_MODELS_SQL = f"""
WITH {_GATE_SQL},
  e AS (SELECT DISTINCT ON (event_id) * FROM model_packages),
  g AS (SELECT model_group FROM e GROUP BY model_group ORDER BY count(*) DESC, model_group LIMIT 1),
  ing AS (SELECT mp.* FROM model_packages mp JOIN g USING (model_group)),
  top AS (SELECT coalesce(max(version), 0) AS top FROM ing),
  fresh AS (SELECT * FROM gate WHERE accuracy >= 0 AND run_id NOT IN (SELECT run_id FROM ing))
SELECT (SELECT model_group FROM g) AS model_group,
       (top + row_number() OVER (ORDER BY written_at, run_id))::INTEGER AS version,
       run_id, 'PendingManualApproval' AS status, accuracy
FROM fresh, top"""

EXPERIMENT_ANALYTICS_SQL = f"""
WITH {_LOG_METRICS_SQL},
  st AS (SELECT run_id AS component_id, metric_name, min(value) AS mn, max(value) AS mx, avg(value) AS av,
                stddev_samp(value) AS sd, arg_max(value, (ts, value)) AS last, count(*) AS cnt
         FROM m WHERE value IS NOT NULL GROUP BY ALL),
  mp AS (SELECT component_id, map_from_entries(list({{'k': metric_name, 'v': {{'min': mn, 'max': mx, 'avg': av,
                'stddev': sd, 'last': last, 'count': cnt}}}})) AS metrics FROM st GROUP BY component_id),
  pd AS (SELECT DISTINCT * FROM param_log),
  cur AS (SELECT component_id, name, arg_max({{'v': value}}, seq).v AS value FROM pd GROUP BY component_id, name),
  pm AS (SELECT component_id, map_from_entries(list({{'k': name, 'v': value}})) AS params FROM cur GROUP BY component_id),
  l AS (SELECT DISTINCT experiment, trial, component_id FROM trial_links)
SELECT experiment, trial, component_id, job_type, status, coalesce(params, MAP {{}}) AS params,
       coalesce(metrics, MAP {{}}) AS metrics
FROM l JOIN components USING (component_id) LEFT JOIN pm USING (component_id) LEFT JOIN mp USING (component_id)"""
