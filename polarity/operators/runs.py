"""Job logs, experiment tracking and the model registry as tables.

Logs of training and evaluation jobs become a long metric table; trial links,
components and the parameter log become experiment tables; evaluation reports
and the registry change feed drive the quality gate, registration and the
choice of the model that scoring uses.  All "latest" and "best" picks are
aggregates over structs (``max``/``min`` of ``(order key, value)``), which
combine map-side, rather than sorted windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The metric names the training and evaluation jobs print in their log dicts.
METRIC_NAMES = ("loss", "learning_rate", "epoch", "eval_loss", "eval_accuracy", "eval_f1",
                "eval_precision", "eval_recall", "eval_runtime", "eval_samples_per_second")

# A decimal number with optional sign, fraction and exponent (4.5e-05 stays whole).
NUMBER_PATTERN = r"[-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"

# The patterns the training jobs declare to their tracker, one per metric name:
# "'NAME': ([0-9]+(.|e\-)[0-9]+),?"  (they read 4.5e-05 as 4.5 and miss 1 and -0.5).
DECLARED_PATTERN_TEMPLATE = "'{name}': ([0-9]+(.|e\\-)[0-9]+),?"

STATUSES = ("PendingManualApproval", "Approved", "Rejected")


def declared_definitions(names=METRIC_NAMES) -> list[tuple[str, str]]:
    """(name, pattern) pairs as the training jobs declare them."""
    return [(n, DECLARED_PATTERN_TEMPLATE.format(name=n)) for n in names]


def default_definitions(names=METRIC_NAMES) -> list[tuple[str, str]]:
    """(name, pattern) pairs reading the whole number after ``'NAME': ``."""
    return [(n, f"'{n}': ({NUMBER_PATTERN})") for n in names]


def distinct_log_rows(logs: DataFrame) -> DataFrame:
    """Identical log rows once.  All columns form the key, so no single run
    (however long) concentrates the shuffle."""
    return logs.dropDuplicates()


def extract_metrics(logs: DataFrame, definitions, dedupe: bool = True) -> DataFrame:
    """Apply named regexes to log lines; group 1 of the first match, read as a
    double, is the value.  One row per (log row, matching name):
    ``run_id, ts, metric_name, value``.  One scan, no join."""
    defs = list(definitions)
    # A line can only yield a row if it matches one of the patterns.
    any_pattern = "|".join(f"(?:{pattern})" for _, pattern in defs)
    rows = logs.select("run_id", "log_stream", "ts", "line", "ingested_at") \
        if "log_stream" in logs.columns else logs
    rows = rows.filter(F.col("line").rlike(any_pattern) if defs else F.lit(False))
    if dedupe:
        rows = distinct_log_rows(rows)
    found = F.array(*[F.struct(F.lit(name).alias("metric_name"),
                               F.regexp_extract("line", pattern, 1).alias("raw"))
                      for name, pattern in defs])
    return (rows.select("run_id", "ts", F.explode(found).alias("m"))
            .select("run_id", "ts", "m.metric_name", F.col("m.raw").try_cast("double").alias("value"))
            .filter(F.col("value").isNotNull()))


def scrape_metrics(logs: DataFrame, names=METRIC_NAMES) -> DataFrame:
    """The named training and evaluation metrics, whole numbers, quote-delimited names."""
    return extract_metrics(logs, default_definitions(names))


def metric_series(metrics: DataFrame, runs=None, names=None) -> DataFrame:
    """Per (run, metric, ts) the mean of the values logged at that instant."""
    df = metrics
    if runs is not None:
        df = df.filter(F.col("run_id").isin(*list(runs)))
    if names is not None:
        df = df.filter(F.col("metric_name").isin(*list(names)))
    return (df.groupBy("run_id", "metric_name", "ts").agg(F.avg("value").alias("value"))
            .select("run_id", "metric_name", "ts", "value"))


def latest_value(ts: str = "ts", value: str = "value") -> Column:
    """Value at the greatest timestamp, ties to the larger value."""
    return F.max(F.struct(F.col(ts), F.col(value)))[value]


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Per (run, metric): min, max, avg, sample stddev, last and count."""
    return metrics.groupBy("run_id", "metric_name").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("avg"),
        F.stddev_samp("value").alias("stddev"), latest_value().alias("last"),
        F.count(F.lit(1)).alias("count"))


def final_results(metrics: DataFrame) -> DataFrame:
    """Per run, every ``eval_*`` metric plus ``epoch`` at its latest ts, as
    ``run_id, key, value``; runs without an eval metric are left out."""
    picked = metrics.filter(F.col("metric_name").startswith("eval_") | (F.col("metric_name") == "epoch"))
    latest = picked.groupBy("run_id", F.col("metric_name").alias("key")).agg(latest_value().alias("value"))
    with_eval = latest.filter(F.col("key").startswith("eval_")).select("run_id").distinct()
    return latest.join(with_eval, on="run_id", how="left_semi")


def result_lines(results: DataFrame) -> DataFrame:
    """``run_id, key, line_no, line`` with keys sorted by code point and values
    in shortest round-trip form.  Groups are a run's few keys."""
    from polarity.functions.numfmt import shortest_repr
    w = Window.partitionBy("run_id").orderBy("key")
    return (results.withColumn("line_no", F.row_number().over(w).cast("int"))
            .withColumn("line", F.concat(F.col("key"), F.lit(" = "), shortest_repr(F.col("value"))))
            .select("run_id", "key", "line_no", "line"))


# ------------------------------------------------------------ experiments

def distinct_links(links: DataFrame) -> DataFrame:
    """One row per (experiment, trial, component_id): the display name of the
    earliest link (ties to the smaller name) and the first link time."""
    return links.groupBy("experiment", "trial", "component_id").agg(
        F.min(F.struct("linked_at", "display_name"))["display_name"].alias("display_name"),
        F.min("linked_at").alias("linked_at"))


def trial_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """Links joined to the components that still exist."""
    comp = components.select("component_id", "job_type", "family", "status", "created_at", "ended_at")
    return distinct_links(links).join(comp, on="component_id", how="inner").select(
        "experiment", "trial", "component_id", "display_name", "linked_at",
        "job_type", "family", "status", "created_at", "ended_at")


def run_parameters(param_log: DataFrame) -> DataFrame:
    """Current value (highest seq, even a null one) and its logged_at per
    (component, name), with the number of distinct writes.  Names and values
    are taken exactly as logged."""
    rows = param_log.dropDuplicates()
    return rows.groupBy("component_id", "name").agg(
        F.max(F.struct("seq", "value", "logged_at")).alias("_last"),
        F.count(F.lit(1)).alias("writes")).select(
        "component_id", "name", F.col("_last.value").alias("value"),
        F.col("_last.logged_at").alias("logged_at"), "writes")


def parameter_maps(param_log: DataFrame) -> DataFrame:
    """``component_id, params`` with params a map of name to current value."""
    current = run_parameters(param_log)
    return current.groupBy("component_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("params"))


def experiment_analytics(components: DataFrame, links: DataFrame, param_log: DataFrame,
                         metrics: DataFrame) -> DataFrame:
    """One row per (experiment, trial, component) link: job type, status,
    current parameters and a map of metric name to summary statistics."""
    stats = metric_summary(metrics)
    metric_maps = stats.groupBy(F.col("run_id").alias("component_id")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            "metric_name", F.struct("min", "max", "avg", "stddev", "last", "count")))).alias("metrics"))
    empty_params = F.create_map().cast("map<string,string>")
    empty_metrics = F.create_map().cast(
        "map<string,struct<min:double,max:double,avg:double,stddev:double,last:double,count:bigint>>")
    base = (links.select("experiment", "trial", "component_id").distinct()
            .join(components.select("component_id", "job_type", "status"), on="component_id", how="inner"))
    return (base.join(parameter_maps(param_log), on="component_id", how="left")
            .join(metric_maps, on="component_id", how="left")
            .select("experiment", "trial", "component_id", "job_type", "status",
                    F.coalesce("params", empty_params).alias("params"),
                    F.coalesce("metrics", empty_metrics).alias("metrics")))


def best_trial_per_tuning_job(components: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per tuning job, the training component whose final eval_loss (value at
    its latest ts, ties to the smaller value) is lowest, ties to the smaller id."""
    tuned = components.filter(F.col("tuning_job").isNotNull()).select("component_id", "tuning_job")
    final = (metrics.filter(F.col("metric_name") == "eval_loss")
             .groupBy("run_id")
             .agg(F.max(F.struct(F.col("ts"), (-F.col("value")).alias("neg")))["neg"].alias("neg")))
    cands = tuned.join(final.select(F.col("run_id").alias("component_id"), (-F.col("neg")).alias("objective")),
                       on="component_id", how="inner")
    return cands.groupBy("tuning_job").agg(
        F.min(F.struct("objective", "component_id")).alias("_best"),
        F.count(F.lit(1)).alias("candidates")).select(
        "tuning_job", F.col("_best.component_id").alias("component_id"),
        F.col("_best.objective").alias("objective"), "candidates")


# ------------------------------------------------------------ gate, registry

ACCURACY_PATH = "$.binary_classification_metrics.accuracy.value"


def json_number(doc: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; null when the document does not
    parse or the value is missing, null, a string or any other non-number."""
    v = F.variant_get(F.try_parse_json(doc), path, "variant")
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """Latest report per run by written_at, ties to the larger report text."""
    return reports.groupBy("run_id").agg(F.max(F.struct("written_at", "report")).alias("_r")).select(
        "run_id", F.col("_r.written_at").alias("written_at"), F.col("_r.report").alias("report"))


def quality_gate(reports: DataFrame, threshold: float = 0.0, path: str = ACCURACY_PATH) -> DataFrame:
    """``run_id, accuracy, passed``: passed when the latest report's value at
    ``path`` is a number ``>= threshold``; a missing value fails."""
    latest = latest_reports(reports)
    acc = json_number(F.col("report"), path)
    return latest.select("run_id", acc.alias("accuracy"), "written_at", "report").withColumn(
        "passed", F.coalesce(F.col("accuracy") >= F.lit(float(threshold)), F.lit(False)))


def canonical_status(status) -> Column:
    s = F.lower(F.trim(F.col(status) if isinstance(status, str) else status))
    out = None
    for name in STATUSES:
        out = (F.when(s == name.lower(), F.lit(name)) if out is None
               else out.when(s == name.lower(), F.lit(name)))
    return out


def distinct_registry_events(events: DataFrame) -> DataFrame:
    """Registry events once per event_id, status in canonical case."""
    return events.dropDuplicates(["event_id"]).withColumn("status", canonical_status("status"))


def registry_state(events: DataFrame) -> DataFrame:
    """Current state per (model_group, version): run and path of the first
    event, registered_at, the status of the latest event by event_time (ties to
    the larger event_id) with its time, and the number of distinct events."""
    return state_from_events(distinct_registry_events(events))


def state_from_events(ev: DataFrame) -> DataFrame:
    """The per-package state of ``registry_state`` from events that are
    already distinct and in canonical case (a batch table or a stream)."""
    return ev.groupBy("model_group", "version").agg(
        F.min(F.struct("event_time", "event_id", "run_id", "model_path")).alias("_first"),
        F.max(F.struct("event_time", "event_id", "status")).alias("_last"),
        F.count(F.lit(1)).alias("events")).select(
        "model_group", "version", F.col("_first.run_id").alias("run_id"),
        F.col("_first.model_path").alias("model_path"),
        F.col("_first.event_time").alias("registered_at"),
        F.col("_last.status").alias("status"), F.col("_last.event_time").alias("status_at"), "events")


def approved_models(state: DataFrame, order: str = "newest") -> DataFrame:
    """Per group, the Approved package scoring should use: latest registered_at
    (ties to the higher version), or earliest (ties lower) with ``order='oldest'``."""
    if order not in ("newest", "oldest"):
        raise ValueError("order must be 'newest' or 'oldest'")
    approved = state.filter(F.col("status") == "Approved")
    pick = F.max if order == "newest" else F.min
    return approved.groupBy("model_group").agg(
        pick(F.struct("registered_at", "version", "run_id", "model_path")).alias("_p")).select(
        "model_group", F.col("_p.version").alias("version"), F.col("_p.run_id").alias("run_id"),
        F.col("_p.model_path").alias("model_path"))


def busiest_group(events: DataFrame) -> str | None:
    """The group with most distinct events, ties to the smallest name (one row
    is collected)."""
    row = (events.dropDuplicates(["event_id"]).groupBy("model_group").count()
           .orderBy(F.desc("count"), "model_group").limit(1).collect())
    return row[0]["model_group"] if row else None


def next_versions(gate: DataFrame, events: DataFrame, group: str) -> DataFrame:
    """Runs that passed the gate and have no event in ``group`` yet, numbered
    after the group's highest version in order of report time, then run_id."""
    in_group = events.filter(F.col("model_group") == group)
    top = in_group.groupBy("model_group").agg(F.max("version").alias("_top"))
    fresh = (gate.filter("passed").join(in_group.select("run_id").distinct(), on="run_id", how="left_anti")
             .withColumn("model_group", F.lit(group)))
    # One row per newly registered run of the group; the window orders the new
    # registrations of one group, not the data.
    order = Window.partitionBy("model_group").orderBy("written_at", "run_id")
    return (fresh.join(top, on="model_group", how="left")
            .withColumn("version", (F.coalesce("_top", F.lit(0)) + F.row_number().over(order)).cast("int"))
            .select(F.lit(group).alias("model_group"), "version", "run_id",
                    F.lit("PendingManualApproval").alias("status"), "accuracy", "report", "written_at"))


def best_run_per_experiment(reports: DataFrame, links: DataFrame, components: DataFrame,
                            param_log: DataFrame) -> DataFrame:
    """Per experiment, the Training run with the highest report accuracy (ties
    to the smaller run_id), its family, the candidate count and its parameters."""
    acc = quality_gate(reports).filter(F.col("accuracy").isNotNull()).select("run_id", "accuracy")
    training = components.filter(F.col("job_type") == "Training").select(
        F.col("component_id").alias("run_id"), "family")
    exp = links.select("experiment", F.col("component_id").alias("run_id")).distinct()
    cands = exp.join(training, on="run_id", how="inner").join(acc, on="run_id", how="inner")
    best = cands.groupBy("experiment").agg(
        F.min(F.struct((-F.col("accuracy")).alias("neg"), "run_id", "family", "accuracy")).alias("_b"),
        F.count(F.lit(1)).alias("runs"))
    params = parameter_maps(param_log).withColumnRenamed("component_id", "run_id")
    empty = F.create_map().cast("map<string,string>")
    return (best.select("experiment", F.col("_b.run_id").alias("run_id"), F.col("_b.family").alias("family"),
                        F.col("_b.accuracy").alias("accuracy"), "runs")
            .join(params, on="run_id", how="left")
            .select("experiment", "run_id", "family", "accuracy", "runs",
                    F.coalesce("params", empty).alias("params")))
