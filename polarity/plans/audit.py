"""Jobs that check labels, candidates for approval and the origin of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polarity.operators import audit as A
from polarity.operators import runs as R
from polarity.operators.corpus import clean_reviews
from polarity.plans.corpus import CLEAN_SQL
from polarity.plans.evaluation import RUN_OUTPUT_SCORES_SQL, run_output_scores
from polarity.plans.tracking import APPROVED_MODEL_SQL, REGISTRY_STATE_SQL, RUN_PARAMETERS_SQL, TRIAL_COMPONENTS_SQL
from polarity.sources.tables import read_table


def find_label_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews to relabel: most runs predict the class that their label denies."""
    return A.label_errors(clean_reviews(read_table(spark, tables_dir, "reviews")), run_output_scores(spark, tables_dir))


def compare_to_approved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each registered version and its group's approved model are right, on reviews both scored."""
    state = R.registry_state(read_table(spark, tables_dir, "model_packages"))
    labels = clean_reviews(read_table(spark, tables_dir, "reviews")).select("review_id", "label")
    return A.compare_to_approved(state, R.approved_models(state),
                                 run_output_scores(spark, tables_dir).drop("label"), labels)


def trace_model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiments, preprocessing and evaluation runs, and parameters behind every registered version."""
    return A.model_lineage(
        R.registry_state(read_table(spark, tables_dir, "model_packages")),
        R.trial_components(read_table(spark, tables_dir, "trial_links"), read_table(spark, tables_dir, "components")),
        R.parameter_maps(read_table(spark, tables_dir, "param_log")))


def explain_model_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose reviews each run gets wrong more or less often than its average."""
    outputs = run_output_scores(spark, tables_dir).where("label is not null and score is not null and prediction is not null")
    texts = read_table(spark, tables_dir, "reviews").select("review_id", "text").dropDuplicates(["review_id"])
    return A.error_words(outputs, texts)


LABEL_ERRORS_SQL = f"""
WITH {CLEAN_SQL},
  scored AS ({RUN_OUTPUT_SCORES_SQL}),
  votes AS (SELECT review_id, clean.split, clean.label, clean.text, count(*) AS runs,
                   count(*) FILTER (WHERE prediction <> clean.label) AS against, avg(score) AS mean_score
            FROM scored JOIN clean USING (review_id) WHERE score IS NOT NULL GROUP BY ALL)
SELECT * FROM votes WHERE 2 * against > runs"""

COMPARE_TO_APPROVED_SQL = f"""
WITH {CLEAN_SQL},
  scored AS ({RUN_OUTPUT_SCORES_SQL}),
  state AS ({REGISTRY_STATE_SQL}),
  approved AS ({APPROVED_MODEL_SQL}),
  judged AS (SELECT run_id, review_id, prediction = clean.label AS ok
             FROM scored JOIN clean USING (review_id) WHERE prediction IS NOT NULL),
  pairs AS (SELECT s.model_group, s.version, s.run_id, s.status, a.version AS approved_version, a.run_id AS approved_run
            FROM state s JOIN approved a USING (model_group) WHERE s.run_id <> a.run_id)
SELECT p.model_group, p.version, p.run_id, p.status, p.approved_version,
       count(*) FILTER (WHERE m.ok IS NOT NULL AND o.ok IS NOT NULL) AS shared,
       count(*) FILTER (WHERE m.ok AND o.ok) AS both_right,
       count(*) FILTER (WHERE NOT m.ok AND o.ok) AS only_approved_right,
       count(*) FILTER (WHERE m.ok AND NOT o.ok) AS only_this_right,
       count(*) FILTER (WHERE NOT m.ok AND NOT o.ok) AS both_wrong
FROM pairs p LEFT JOIN judged m ON m.run_id = p.run_id
     LEFT JOIN judged o ON o.run_id = p.approved_run AND o.review_id = m.review_id
GROUP BY ALL"""

MODEL_LINEAGE_SQL = f"""
WITH state AS ({REGISTRY_STATE_SQL}),
  links AS ({TRIAL_COMPONENTS_SQL}),
  current AS ({RUN_PARAMETERS_SQL}),
  maps AS (SELECT component_id, map_from_entries(list({{'k': name, 'v': value}})) AS params FROM current GROUP BY component_id),
  around AS (SELECT DISTINCT t.component_id AS run_id, c.experiment, c.component_id, c.job_type
             FROM links t JOIN links c USING (experiment, trial)),
  origin AS (SELECT run_id, list_sort(list(DISTINCT experiment)) AS experiments,
                    list_sort(list(DISTINCT component_id) FILTER (WHERE job_type = 'Processing')) AS preprocessing,
                    list_sort(list(DISTINCT component_id) FILTER (WHERE job_type = 'Evaluation')) AS evaluations
             FROM around GROUP BY run_id),
  used AS (SELECT run_id, component_id FROM around WHERE job_type = 'Processing'
           UNION SELECT run_id, run_id FROM state),
  settings AS (SELECT run_id, map_from_entries(list({{'k': component_id, 'v': params}})) AS params
               FROM used JOIN maps USING (component_id) GROUP BY run_id)
SELECT model_group, version, run_id, status, coalesce(experiments, []) AS experiments,
       coalesce(preprocessing, []) AS preprocessing, coalesce(evaluations, []) AS evaluations,
       coalesce(params, MAP {{}}) AS params
FROM state LEFT JOIN origin USING (run_id) LEFT JOIN settings USING (run_id)"""


ERROR_WORDS_SQL = f"""
WITH scored AS ({RUN_OUTPUT_SCORES_SQL}),
  texts AS (SELECT review_id, any_value(text) AS text FROM reviews WHERE text IS NOT NULL GROUP BY review_id),
  used AS (SELECT run_id, prediction <> label AS wrong, text FROM scored JOIN texts USING (review_id)
           WHERE label IS NOT NULL AND score IS NOT NULL),
  rates AS (SELECT run_id, avg(wrong::int) AS rate FROM used GROUP BY run_id),
  words AS (SELECT run_id, wrong, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM used)
SELECT run_id, word, count(*) AS reviews, count(*) FILTER (WHERE wrong) AS wrong, count(*) * any_value(rate) AS expected
FROM words JOIN rates USING (run_id) GROUP BY run_id, word"""
