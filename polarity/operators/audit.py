"""Checks that combine stored model outputs with the corpus and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_errors(clean: DataFrame, outputs: DataFrame) -> DataFrame:
    """Reviews whose label more than half of the runs contradict.

    ``outputs`` has one row ``(run_id, review_id, score, prediction)`` per run and
    review; rows without a score don't count.  Votes are summed per review
    before the join, so each text meets one row.
    """
    votes = (outputs.where("review_id is not null and score is not null and prediction is not null")
             .groupBy("review_id")
             .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("prediction") == 1).alias("_ones"),
                  F.avg("score").alias("mean_score")))
    against = F.when(F.col("label") == 1, F.col("runs") - F.col("_ones")).otherwise(F.col("_ones"))
    return (clean.join(votes, on="review_id", how="inner").withColumn("against", against)
            .where(2 * F.col("against") > F.col("runs"))
            .select("review_id", "split", "label", "text", "runs", "against", "mean_score"))


def compare_to_approved(state: DataFrame, approved: DataFrame, outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every registered version next to its group's approved one, on the reviews that both scored.

    ``labels(review_id, label)`` are the true labels.  Versions of the approved
    run itself are left out; a version that shares no review has zeros.
    """
    groups = approved.select("model_group", F.col("version").alias("approved_version"),
                             F.col("run_id").alias("_approved_run"))
    versions = (state.join(groups, on="model_group", how="inner")
                .where(~F.col("run_id").eqNullSafe(F.col("_approved_run"))))
    judged = (outputs.where("prediction is not null").join(labels, on="review_id", how="inner")
              .select("run_id", "review_id", (F.col("prediction") == F.col("label")).alias("_right")))
    own = judged.join(versions.select("run_id", "_approved_run").distinct(), on="run_id", how="inner")
    theirs = (judged.join(groups.select(F.col("_approved_run").alias("run_id")).distinct(), on="run_id", how="left_semi")
              .select(F.col("run_id").alias("_approved_run"), "review_id", F.col("_right").alias("_theirs")))
    mine, other = F.col("_right"), F.col("_theirs")
    counts = {"shared": F.count(F.lit(1)), "both_right": F.count_if(mine & other),
              "only_approved_right": F.count_if(~mine & other), "only_this_right": F.count_if(mine & ~other),
              "both_wrong": F.count_if(~mine & ~other)}
    compared = (own.join(theirs, on=["_approved_run", "review_id"], how="inner")
                .groupBy("run_id", "_approved_run").agg(*[c.alias(name) for name, c in counts.items()]))
    return (versions.join(compared, on=["run_id", "_approved_run"], how="left").fillna(0, list(counts))
            .select("model_group", "version", "run_id", "status", "approved_version", *counts))


def model_lineage(state: DataFrame, linked: DataFrame, parameters: DataFrame) -> DataFrame:
    """Experiments, preprocessing, evaluations and parameters behind each registered version.

    ``linked`` has the components of every trial, ``parameters(component_id,
    params)`` a map of current values per component.  Versions whose run is
    in no trial keep their row with empty arrays.
    """
    trials = (linked.join(state.select(F.col("run_id").alias("component_id")).distinct(), on="component_id", how="left_semi")
              .select(F.col("component_id").alias("run_id"), "experiment", "trial"))
    around = trials.join(linked.select("experiment", "trial", "component_id", "job_type"), on=["experiment", "trial"])

    def of_type(job_type: str):
        return F.sort_array(F.collect_set(F.when(F.col("job_type") == job_type, F.col("component_id"))))

    origin = around.groupBy("run_id").agg(
        F.sort_array(F.collect_set("experiment")).alias("experiments"),
        of_type("Processing").alias("preprocessing"), of_type("Evaluation").alias("evaluations"))
    used = (around.where("job_type = 'Processing'").select("run_id", "component_id")
            .union(state.where("run_id is not null").select("run_id", "run_id")).distinct())
    params = (used.join(parameters, on="component_id", how="inner").groupBy("run_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("component_id", "params"))).alias("params")))
    nothing = F.array().cast("array<string>")
    return (state.join(origin, on="run_id", how="left").join(params, on="run_id", how="left")
            .select("model_group", "version", "run_id", "status",
                    *[F.coalesce(c, nothing).alias(c) for c in ("experiments", "preprocessing", "evaluations")],
                    F.coalesce("params", F.create_map().cast("map<string,map<string,string>>")).alias("params")))


def error_words(outputs: DataFrame, texts: DataFrame) -> DataFrame:
    """How often each run is wrong on reviews that have a word, next to what its average predicts.

    ``outputs(run_id, review_id, label, prediction)`` has a row per run and review,
    ``texts(review_id, text)`` a row per review.  Words are runs of letters and
    digits in lower case, counted once per review.  Outputs without a text are
    left out; those whose text has no word count in the run's average only.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    judged = outputs.select("run_id", "review_id", (F.col("prediction") != F.col("label")).alias("_wrong"))
    known = texts.where("text is not null")
    rates = (judged.join(known.select("review_id"), on="review_id", how="left_semi")
             .groupBy("run_id").agg(F.avg(F.col("_wrong").cast("double")).alias("_rate")))
    found = (judged.join(known.select("review_id", words.alias("_words")), on="review_id", how="inner")
             .select("run_id", "_wrong", F.explode("_words").alias("word"))
             .groupBy("run_id", "word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_wrong").alias("wrong")))
    return found.join(rates, on="run_id", how="inner").select(
        "run_id", "word", "reviews", "wrong", (F.col("reviews") * F.col("_rate")).alias("expected"))
