"""Evaluation of stored class scores: counts, metrics, curves, AUC and reports.

Every operator groups by ``by`` (``run_id`` by default) so one pass evaluates
many runs.  Curves need running totals over scores in descending order; they
are computed without a window spanning a whole run (see ``ordered_running``),
so a run holding a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.scores import argmax2, class1_score, logsumexp

# Buckets per group for running totals; each bucket is ranked in its own task.
RUNNING_BUCKETS = 64

# Points tables up to this many rows take plain per-group windows: a task then
# sorts at most this many (score, count) rows, which is cheap and bounded.
PLAIN_WINDOW_ROWS = 1_000_000


def _ratio(num, den) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(F.col(num) if isinstance(num, str) else num,
                                   F.col(den) if isinstance(den, str) else den), F.lit(0.0)).cast("double")


# ---------------------------------------------------------------- run outputs

def distinct_outputs(run_outputs: DataFrame, keys=("run_id", "review_id")) -> DataFrame:
    """One row per (run, review); stored copies are identical."""
    return run_outputs.dropDuplicates(list(keys))


def output_scores(run_outputs: DataFrame) -> DataFrame:
    """``run_id, review_id, output_kind, label, score, prediction`` per distinct output.

    Logits: score is the softmax probability of class 1 and prediction the
    larger logit (0 on ties).  Probabilities: score is p1, prediction p1 > p0.
    """
    df = distinct_outputs(run_outputs)
    valid_scores = F.col("scores").isNotNull() & (F.size("scores") >= 2)
    return df.select(
        "run_id", "review_id", "output_kind", "label",
        F.when(valid_scores, class1_score("output_kind", "scores")).alias("score"),
        F.when(valid_scores, argmax2("scores")).alias("prediction"))


def labelled_scores(run_outputs: DataFrame, kind: str | None = None) -> DataFrame:
    """Scored rows with a known label and a score, optionally of one output kind."""
    df = run_outputs if kind is None else run_outputs.filter(F.col("output_kind") == kind)
    return (output_scores(df)
            .filter(F.col("label").isNotNull() & F.col("score").isNotNull() & F.col("prediction").isNotNull()))


# ---------------------------------------------------------- counts and metrics

def confusion_counts(scored: DataFrame, by=("run_id",), label="label", prediction="prediction",
                     valid: Column | None = None) -> DataFrame:
    """tp, fp, fn, tn per group (class 1 positive), zero cells included.

    With ``valid`` given, rows failing it are counted nowhere but their group
    still appears (with zeros).
    """
    y, p = F.col(label), F.col(prediction)
    ok = valid if valid is not None else F.lit(True)
    return scored.groupBy(*by).agg(
        F.count_if(ok & (y == 1) & (p == 1)).alias("tp"),
        F.count_if(ok & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(ok & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(ok & (y == 0) & (p == 0)).alias("tn"))


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Adds accuracy (null without rows), precision, recall, f1 (0 on empty denominators)
    and prediction_auc = (TPR + TNR) / 2 (null when a class is absent)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return (counts
            .withColumn("accuracy", F.try_divide(tp + tn, n).cast("double"))
            .withColumn("precision", _ratio(tp, tp + fp))
            .withColumn("recall", _ratio(tp, tp + fn))
            .withColumn("f1", _ratio(2 * tp, 2 * tp + fp + fn))
            .withColumn("prediction_auc", F.when((tp + fn > 0) & (tn + fp > 0),
                                                 ((tp / (tp + fn)) + (tn / (tn + fp))) / 2)))


def binary_metrics(run_outputs: DataFrame) -> DataFrame:
    """Confusion counts and binary metrics per run in a single aggregate."""
    scored = output_scores(run_outputs)
    valid = F.col("label").isNotNull() & F.col("score").isNotNull() & F.col("prediction").isNotNull()
    counts = confusion_counts(scored, valid=valid)
    return with_binary_metrics(counts).select("run_id", "tp", "fp", "fn", "tn", "accuracy",
                                              "precision", "recall", "f1")


def metric_columns(label="label", prediction="prediction", extra: dict | None = None) -> dict:
    """Named aggregate Columns (accuracy, precision, recall, f1 for class 1) for a
    single ``agg`` call, plus any ``extra`` name -> aggregate Column."""
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y == 0) & (p == 1))
    fn = F.count_if((y == 1) & (p == 0))
    n = F.count(F.lit(1))
    cols = {
        "accuracy": F.try_divide(F.count_if(y == p), n).cast("double"),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }
    cols.update(extra or {})
    return cols


def compute_metrics(scored: DataFrame, by=(), label="label", prediction="prediction",
                    extra: dict | None = None, prefix: str = "") -> DataFrame:
    """Named metrics from labels and predictions, one row per group, in one pass."""
    cols = metric_columns(label, prediction, extra)
    aggs = [c.alias(prefix + name) for name, c in cols.items()]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def cross_entropy(run_outputs: DataFrame) -> DataFrame:
    """Mean of logsumexp(logits) - logits[label] over labelled logits rows, per run."""
    df = (distinct_outputs(run_outputs.filter(F.col("output_kind") == "logits"))
          .filter(F.col("label").isNotNull() & F.col("scores").isNotNull()))
    loss = logsumexp("scores") - F.get(F.col("scores"), F.col("label"))
    return (df.groupBy("run_id")
            .agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------- running totals

def _plain_running(points: DataFrame, by, oc: Column, sum_cols, ascending: bool) -> DataFrame:
    ordering = oc.asc() if ascending else oc.desc()
    w = Window.partitionBy(*by).orderBy(ordering)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = (points.withColumn("position", F.row_number().over(w))
           .withColumn("group_rows", F.count(F.lit(1)).over(Window.partitionBy(*by))))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(running)).withColumn(f"next_{c}", F.lead(c).over(w))
    return out


def ordered_running(points: DataFrame, by, order_col: str, sum_cols, buckets: int = RUNNING_BUCKETS,
                    ascending: bool = False, plain_below: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` and a 1-based ``position`` along
    ``order_col`` within each ``by`` group, plus ``next_<c>`` (the next row's
    value, null for the last) and ``group_rows``.

    ``points`` must hold one row per (by, order_col).  Each group is cut into
    equal-count buckets at approximate quantiles of ``order_col``; rows are
    ranked inside their bucket, and bucket offsets come from a small table of
    bucket totals.  No task sees a whole group.  When ``plain_below`` is given
    and ``points`` has no more rows than that, plain per-group windows are used
    instead (cheaper, and bounded by that count).
    """
    by = list(by)
    oc = F.col(order_col)
    if plain_below is not None and points.count() <= plain_below:
        return _plain_running(points, by, oc, sum_cols, ascending)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = points.groupBy(*by).agg(F.percentile_approx(order_col, fractions, 10000).alias("_bounds"))
    rank_in = F.size(F.filter("_bounds", lambda b: b < oc))
    bucket = rank_in if ascending else F.lit(buckets) - rank_in
    bucketed = points.join(bounds, on=by, how="inner").withColumn("_bkt", bucket).drop("_bounds")
    ordering = oc.asc() if ascending else oc.desc()

    totals = (bucketed.groupBy(*by, "_bkt")
              .agg(F.count(F.lit(1)).alias("_bn"),
                   *[F.sum(c).alias(f"_bsum_{c}") for c in sum_cols],
                   # first row of the bucket in the running order
                   F.max_by(F.struct(*[F.col(c) for c in sum_cols]),
                            oc if not ascending else -oc).alias("_first")))
    prior = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy(*by).orderBy("_bkt")
    offsets = totals.select(
        *by, "_bkt",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bsum_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.lead(F.col(f"_first.{c}")).over(following).alias(f"_nextb_{c}") for c in sum_cols],
        F.sum("_bn").over(Window.partitionBy(*by)).alias("group_rows"))

    inside = Window.partitionBy(*by, "_bkt").orderBy(ordering)
    running = Window.partitionBy(*by, "_bkt").orderBy(ordering).rowsBetween(Window.unboundedPreceding, 0)
    out = bucketed.join(offsets, on=[*by, "_bkt"], how="inner")
    out = out.withColumn("position", F.col("_off_n") + F.row_number().over(inside))
    for c in sum_cols:
        out = (out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(running))
               .withColumn(f"next_{c}", F.coalesce(F.lead(c).over(inside), F.col(f"_nextb_{c}"))))
    drop = ["_bkt", "_off_n"] + [f"_off_{c}" for c in sum_cols] + [f"_nextb_{c}" for c in sum_cols]
    return out.drop(*drop)


def score_points(scored: DataFrame, by=("run_id",), score="score", label="label",
                 materialize: bool = True) -> DataFrame:
    """One row per (group, distinct score): positives ``pos`` and negatives
    ``neg``.  The table is checkpointed to the shared checkpoint folder (it is
    read several times, and its size picks the running-total plan)."""
    points = (scored.groupBy(*by, F.col(score).alias("score"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) == 0).alias("neg")))
    if materialize:
        from polarity.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(scored.sparkSession)
        points = points.checkpoint(eager=True)
    return points


def _class_totals(points: DataFrame, by) -> DataFrame:
    return points.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(scored: DataFrame, by=("run_id",), drop_intermediate: bool = True,
              points: DataFrame | None = None) -> DataFrame:
    """ROC points ``(point_no, fpr, tpr)`` per group; groups lacking a class give none.

    Distinct scores descending; keep the first and last points and every point
    whose count increment differs from the next one's; (0, 0) comes first.
    """
    by = list(by)
    points = points if points is not None else score_points(scored, by)
    totals = _class_totals(points, by).filter((F.col("P") > 0) & (F.col("N") > 0))
    run = ordered_running(points.join(totals.select(*by), on=by, how="left_semi"), by, "score", ["pos", "neg"],
                          plain_below=PLAIN_WINDOW_ROWS)
    keep = ((F.col("position") == 1) | (F.col("position") == F.col("group_rows"))
            | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg")))
    kept = run.filter(keep) if drop_intermediate else run
    kept = kept.select(*by, "score", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                       F.lit(1).alias("one"))
    numbered = ordered_running(kept, by, "score", ["one"], plain_below=PLAIN_WINDOW_ROWS)
    curve = numbered.select(*by, (F.col("position") + 1).alias("point_no"), "tp", "fp")
    origin = totals.select(*by, F.lit(1).cast("long").alias("point_no"),
                           F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    return (curve.unionByName(origin)
            .join(totals, on=by, how="inner")
            .select(*by, F.col("point_no").cast("int"),
                    (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr")))


def pr_curve(scored: DataFrame, by=("run_id",), points: DataFrame | None = None) -> DataFrame:
    """Precision-recall points ``(point_no, precision, recall)`` per group.

    Points run from the highest threshold down to the first of full recall,
    listed by ascending threshold, then (precision 1, recall 0) is appended.
    Groups without positives give none.
    """
    by = list(by)
    points = points if points is not None else score_points(scored, by)
    totals = _class_totals(points, by).filter(F.col("P") > 0)
    run = ordered_running(points.join(totals.select(*by), on=by, how="left_semi"), by, "score", ["pos", "neg"],
                          plain_below=PLAIN_WINDOW_ROWS)
    run = run.join(totals, on=by, how="inner")
    full = run.filter(F.col("cum_pos") == F.col("P")).groupBy(*by).agg(F.min("position").alias("m"))
    kept = run.join(full, on=by, how="inner").filter(F.col("position") <= F.col("m"))
    curve = kept.select(*by, (F.col("m") - F.col("position") + 1).alias("point_no"),
                        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                        (F.col("cum_pos") / F.col("P")).alias("recall"))
    end = full.select(*by, (F.col("m") + 1).alias("point_no"), F.lit(1.0).alias("precision"),
                      F.lit(0.0).alias("recall"))
    return curve.unionByName(end).select(*by, F.col("point_no").cast("int"), "precision", "recall")


def ranking_auc(scored: DataFrame, by=("run_id",)) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties
    counting one half; null when a class is absent.  ``rows`` counts the input."""
    by = list(by)
    points = score_points(scored, by)
    totals = _class_totals(points, by)
    run = ordered_running(points, by, "score", ["neg"], ascending=True, plain_below=PLAIN_WINDOW_ROWS)
    # negatives strictly below this score = cum_neg - neg
    part = run.groupBy(*by).agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
                                .alias("_wins"))
    return (totals.join(part, on=by, how="left")
            .select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("_wins") / (F.col("P") * F.col("N"))).alias("ranking_auc"),
                    (F.col("P") + F.col("N")).alias("rows")))


def approx_ranking_auc(scored: DataFrame, by=("run_id",), bins: int = 500) -> DataFrame:
    """Ranking AUC from equal-count score bins instead of exact ranks.

    Pairs falling in the same bin count one half, so the error is at most the
    share of (positive, negative) pairs sharing a bin: about 1 / bins for equal
    bins (bounds come from a sketch with rank error 1 / (40 bins)), so 0.0025
    for the default.  One pass to find quantile bounds, one aggregate to a
    bins-per-run table; no per-row ranking.
    """
    by = list(by)
    fractions = [i / bins for i in range(1, bins)]
    key = "score"
    bounds = scored.groupBy(*by).agg(F.percentile_approx(key, fractions, 40 * bins).alias("_bounds"))
    binned = (scored.join(bounds, on=by, how="inner")
              .withColumn("_bin", F.size(F.filter("_bounds", lambda b: b < F.col(key))))
              .groupBy(*by, "_bin")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    below = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    wins = (binned.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
            .groupBy(*by)
            .agg(F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
                 F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    return wins.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                   F.col("_wins") / (F.col("P") * F.col("N"))).alias("auc"))


def score_quantiles(scored: DataFrame, probabilities, by=("run_id",), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``score`` per group: one row per (group, q).
    Each value is one of the group's scores, within rank error 1/accuracy."""
    by = list(by)
    probs = [float(q) for q in probabilities]
    agg = scored.filter(F.col("score").isNotNull()).groupBy(*by).agg(
        F.percentile_approx("score", probs, accuracy).alias("_vals"))
    return (agg.select(*by, F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"),
                                         F.col("_vals").alias("value")).alias("_z"))
            .select(*by, F.inline("_z")))


# ------------------------------------------------------------------ reports

def class_report(scored: DataFrame, by=("run_id",)) -> DataFrame:
    """Per-class precision, recall, f1 and support with macro and weighted
    averages; accuracy and prediction AUC repeated on each row of the group."""
    by = list(by)
    counts = with_binary_metrics(confusion_counts(scored, by))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    c1 = F.struct(_ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                  _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"), (tp + fn).alias("support"))
    c0 = F.struct(_ratio(tn, tn + fn).alias("precision"), _ratio(tn, tn + fp).alias("recall"),
                  _ratio(2 * tn, 2 * tn + fn + fp).alias("f1_score"), (tn + fp).alias("support"))
    rows = counts.select(*by, "accuracy", F.col("prediction_auc").alias("roc_auc"),
                         c0.alias("c0"), c1.alias("c1"))
    n = F.col("c0.support") + F.col("c1.support")

    def avg(field, weighted):
        if weighted:
            return F.coalesce(F.try_divide(F.col(f"c0.{field}") * F.col("c0.support")
                                           + F.col(f"c1.{field}") * F.col("c1.support"), n), F.lit(0.0))
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2

    entries = F.array(
        F.struct(F.lit("0").alias("row_name"), F.col("c0.precision").alias("precision"),
                 F.col("c0.recall").alias("recall"), F.col("c0.f1_score").alias("f1_score"),
                 F.col("c0.support").alias("support")),
        F.struct(F.lit("1").alias("row_name"), F.col("c1.precision").alias("precision"),
                 F.col("c1.recall").alias("recall"), F.col("c1.f1_score").alias("f1_score"),
                 F.col("c1.support").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), avg("precision", False).alias("precision"),
                 avg("recall", False).alias("recall"), avg("f1_score", False).alias("f1_score"),
                 n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), avg("precision", True).alias("precision"),
                 avg("recall", True).alias("recall"), avg("f1_score", True).alias("f1_score"),
                 n.alias("support")))
    return (rows.select(*by, "accuracy", "roc_auc", F.inline(entries))
            .select(*by, "row_name", F.col("precision").cast("double"), F.col("recall").cast("double"),
                    F.col("f1_score").cast("double"), F.col("support").cast("long"),
                    "accuracy", "roc_auc"))


def evaluation_report(scored: DataFrame, by=("run_id",), deviations: DataFrame | None = None) -> DataFrame:
    """One JSON report per group: confusion matrix keyed predicted -> actual,
    accuracy, roc_auc (on predictions), f1, recall, precision, and the full ROC
    and precision-recall curves on the score.

    Curves are gathered per group from the (already thinned) curve tables, so a
    group's task holds its curve points, never its rows.  Standard deviations are
    NaN unless ``deviations`` gives them (``by`` and a struct of that name with a
    field per metric).
    """
    by = list(by)
    m = with_binary_metrics(confusion_counts(scored, by))
    cm = F.create_map(
        F.lit("0"), F.create_map(F.lit("0"), F.col("tn"), F.lit("1"), F.col("fn")),
        F.lit("1"), F.create_map(F.lit("0"), F.col("fp"), F.lit("1"), F.col("tp")))
    if deviations is not None:
        m = m.join(deviations.select(*by, "deviations"), on=by, how="left")

    def metric(name: str, column: str | None = None) -> Column:
        deviation = F.lit("NaN") if deviations is None else F.col("deviations")[name]
        return F.struct(F.col(column or name).cast("double").alias("value"), deviation.alias("standard_deviation")).alias(name)

    points = score_points(scored, by)
    roc = (roc_curve(scored, by, points=points).groupBy(*by)
           .agg(F.sort_array(F.collect_list(F.struct("point_no", "fpr", "tpr"))).alias("_roc")))
    pr = (pr_curve(scored, by, points=points).groupBy(*by)
          .agg(F.sort_array(F.collect_list(F.struct("point_no", "precision", "recall"))).alias("_pr")))
    empty = F.array().cast("array<double>")
    body = (m.join(roc, on=by, how="left").join(pr, on=by, how="left")
            .select(*by, F.struct(
                cm.alias("confusion_matrix"),
                metric("accuracy"), metric("roc_auc", "prediction_auc"), metric("f1"), metric("recall"), metric("precision"),
                F.struct(F.coalesce(F.col("_roc.fpr"), empty).alias("false_positive_rates"),
                         F.coalesce(F.col("_roc.tpr"), empty).alias("true_positive_rates"))
                .alias("receiver_operating_characteristic_curve"),
                F.struct(F.coalesce(F.col("_pr.precision"), empty).alias("precisions"),
                         F.coalesce(F.col("_pr.recall"), empty).alias("recalls"))
                .alias("precision_recall_curve")).alias("binary_classification_metrics")))
    return body.select(*by, F.to_json(F.struct("binary_classification_metrics"),
                                      {"ignoreNullFields": "false"}).alias("report"))


def global_softmax_score(scored_probs: DataFrame, by=("run_id",), p0="p0", p1="p1") -> DataFrame:
    """exp(p1) over the sum of exp(p) across all rows and both classes of the
    group.  The denominator is a per-group aggregate joined back (one row per
    group), not a cross join."""
    by = list(by)
    denom = scored_probs.groupBy(*by).agg(F.sum(F.exp(p0) + F.exp(p1)).alias("_den"))
    return (scored_probs.join(denom, on=by, how="inner")
            .withColumn("global_score", F.exp(p1) / F.col("_den")).drop("_den"))

