"""Training jobs: embeddings, linear SVM with calibration, one-vs-rest,
softmax heads, epoch-wise training, tuning, family comparison and the whole
train-evaluate-register workflow.

Feature tables are written once to the job's folder and read back, which cuts
lineage and lets every fit (and every fold or trial running in parallel)
reuse them.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.scores import softmax
from polarity.operators import corpus as C
from polarity.operators import encoder as EN
from polarity.operators import features as FT
from polarity.operators import metrics as M
from polarity.operators import runs as R
from polarity.operators import tokens as TK
from polarity.operators import train as TR
from polarity.operators.encoder import PositionMixer
from polarity.plans.corpus import MAX_LENGTH, TEST_SIZE, clean_corpus, encode_split, vocabulary
from polarity.session import work_dir
from polarity.sources.encoded import load_encoded, store_encoded
from polarity.sources.reports import write_reports
from polarity.sources.tables import read_table
from polarity.sources.tracking import RunTracker

EPOCH_DEFAULTS = {"epochs": 3, "train_batch_size": 32, "eval_batch_size": 64, "learning_rate": 0.05,
                  "seed": 42}
FIXED_WIDTH_DEFAULTS = {"epochs": 3, "train_batch_size": 16, "eval_batch_size": 8, "learning_rate": 0.1,
                        "evaluate": True}
SEARCH_SPACE = {"learning_rate": (0.001, 0.1), "batch_size": (32, 64)}


def check_params(given: dict, allowed: dict) -> dict:
    """Merge ``given`` over ``allowed`` defaults; unknown names are an error."""
    unknown = sorted(set(given) - set(allowed))
    if unknown:
        raise ValueError(f"unknown parameters: {', '.join(unknown)}")
    return {**allowed, **given}


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hashed_splits(spark: SparkSession, tables_dir: str, root: str, test_size: float = TEST_SIZE,
                  validation_size: float = 0.0) -> DataFrame:
    """Clean reviews re-split 80/20 and embedded: ``review_id, split, label, indices, values``."""
    split = C.train_test_split(clean_corpus(spark, tables_dir).drop("split"), test_size=test_size, validation_size=validation_size)
    vecs = FT.embed_hashed(split, keep=["review_id", "split", "label"])
    return _materialize(vecs, os.path.join(root, "vectors"))


def piece_splits(spark: SparkSession, tables_dir: str, root: str, width: str = "longest"):
    """Encoded splits (stored by split) and their bag-of-pieces vectors."""
    vocab = vocabulary(spark, tables_dir)
    encoded = encode_split(clean_corpus(spark, tables_dir), vocab, TEST_SIZE, MAX_LENGTH,
                           stage_path=os.path.join(root, "unpadded"), width=MAX_LENGTH if width == "fixed" else None)
    path = os.path.join(root, "encoded")
    store_encoded(encoded, path)
    both = load_encoded(spark, path, "train").unionByName(load_encoded(spark, path, "test"))
    skip = [vocab.pad, vocab.cls, vocab.sep, vocab.mapping.get("[MASK]", vocab.pad)]
    vecs = FT.embed_pieces(both, skip, keep=["review_id", "split", "label"])
    feature = {"type": "pieces", "dim": vocab.size, "skip": skip}
    return _materialize(vecs, os.path.join(root, "vectors")), vocab, feature


def _split(vecs: DataFrame, name: str) -> DataFrame:
    return vecs.filter(F.col("split") == name)


def embed_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed, binary, L2-normalised 4096-wide vector of every clean review."""
    return FT.embed_hashed(clean_corpus(spark, tables_dir), keep=["review_id"])


def embed_with_encoder(spark: SparkSession, tables_dir: str, load_encoder=PositionMixer, batch_size: int = 64) -> DataFrame:
    """A vector of every clean review from a user's encoder (``operators.encoder``).

    The linear SVM is trained on the vectors of the 80% split and saved with them,
    in place of the one on hashed vectors."""
    root = work_dir(spark, "embed_with_encoder")
    vocab = vocabulary(spark, tables_dir)
    split = C.train_test_split(clean_corpus(spark, tables_dir).drop("split"), test_size=TEST_SIZE)
    ids = TK.wrap_truncate(F.col("pieces"), vocab, MAX_LENGTH)
    encoded = TK.piece_ids(split, vocab).select("review_id", "split", "label", ids.alias("input_ids")).withColumn(
        "attention_mask", TK.mask_for(F.size("input_ids"), F.size("input_ids")))
    vecs = _materialize(EN.embed_with_encoder(encoded, load_encoder, vocab.pad, batch_size=batch_size), os.path.join(root, "vectors"))
    size = vecs.agg(F.max(F.size("vector"))).first()[0]
    if size:
        model = TR.LinearSVM(dim=size, feature={"type": "encoder", "dim": size}).fit(EN.as_sparse(_split(vecs, "train")))
        model.save(spark, os.path.join(root, "model"))
    return vecs.select("review_id", "vector")


def train_linear_svm(spark: SparkSession, tables_dir: str, C_: float = 1.0) -> DataFrame:
    """Linear SVM (C=1) on the 80% split; margins and predictions on the test split."""
    root = work_dir(spark, "train_linear_svm")
    vecs = hashed_splits(spark, tables_dir, root)
    model = TR.LinearSVM(C=C_).fit(_split(vecs, "train"))
    model.save(spark, os.path.join(root, "model"))
    return _split(vecs, "test").select("review_id", "label", model.margin().alias("margin")).withColumn(
        "prediction", (F.col("margin") > 0).cast("int"))


def train_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest linear SVM: per-class margins and the winning class."""
    root = work_dir(spark, "train_one_vs_rest")
    vecs = hashed_splits(spark, tables_dir, root)
    model = TR.one_vs_rest(_split(vecs, "train"), lambda: TR.LinearSVM())
    model.save(spark, os.path.join(root, "model"))
    classes = F.array(*[F.lit(c) for c in model.classes])
    scored = _split(vecs, "test").select("review_id", "label", model.scores().alias("margins"))
    return scored.withColumn("prediction", F.get(classes, F.array_position("margins", F.array_max("margins")) - 1))


def calibrate_margins(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Margins of the full SVM and probabilities from a sigmoid fitted on
    out-of-fold margins of the training split."""
    root = work_dir(spark, "calibrate_margins")
    vecs = hashed_splits(spark, tables_dir, root)
    model = TR.calibrate(_split(vecs, "train"), folds=folds)
    model.save(spark, os.path.join(root, "model"))
    m = model.margin()
    return _split(vecs, "test").select("review_id", "label", m.alias("margin"), model.calibrated(m).alias("probability"))


def train_softmax_head(spark: SparkSession, tables_dir: str, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Multinomial logistic head on hashed vectors; logits and probabilities on the test split."""
    root = work_dir(spark, "train_softmax_head")
    vecs = hashed_splits(spark, tables_dir, root)
    model = TR.SoftmaxHead(reg=reg, max_iter=max_iter).fit(_split(vecs, "train"))
    model.save(spark, os.path.join(root, "model"))
    return TR.score_softmax(_split(vecs, "test"), model)


def _epoch_trainer(spark, train, test, dim, feature, params, shuffle=True, order_col=None, train_loss=False):
    """``train_loss`` adds the loss of each epoch's model over all training rows, which takes one more pass."""
    rows = []

    def after(epoch, model, stats):
        te = TR.softmax_metrics(test, model, prefix="eval_")
        rows.append({"epoch": epoch, "running_loss": stats["running_loss"], "running_accuracy": stats["running_accuracy"], **te})
        if train_loss:
            rows[-1]["train_loss"] = TR.softmax_metrics(train, model)["loss"]

    model, _ = TR.sgd_epochs(train, dim, epochs=params["epochs"], batch_size=params["train_batch_size"],
                             learning_rate=params["learning_rate"], seed=params.get("seed", 42), shuffle=shuffle,
                             order_col=order_col, feature=feature, on_epoch=after)
    return model, rows


def train_epochs(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Three epochs of mini-batch SGD on hashed vectors (batch 32, rate 0.01):
    training loss and test metrics after each epoch; the model is saved."""
    p = check_params(params, {**EPOCH_DEFAULTS, "learning_rate": 0.01})
    root = work_dir(spark, "train_epochs")
    vecs = hashed_splits(spark, tables_dir, root)
    model, rows = _epoch_trainer(spark, _split(vecs, "train"), _split(vecs, "test"), FT.HASH_DIM,
                                 {"type": "hashed", "dim": FT.HASH_DIM}, p, train_loss=True)
    model.save(spark, os.path.join(root, "model"))
    return spark.createDataFrame(
        [(r["epoch"], r["train_loss"], r["eval_loss"], r["eval_accuracy"], r["eval_f1"], r["eval_precision"],
          r["eval_recall"]) for r in rows],
        "epoch int, train_loss double, eval_loss double, eval_accuracy double, eval_f1 double, "
        "eval_precision double, eval_recall double")


def _results_lines(metrics: dict) -> list[str]:
    return [f"{k} = {metrics[k]!r}" for k in sorted(metrics)]


def train_transformer_classifier(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Cross-entropy head on encoded reviews (bag of word pieces), 3 epochs,
    evaluated on the test split after each; saves the model with its
    vocabulary and writes the final results as sorted key = value lines.
    Unknown parameter names are rejected."""
    p = check_params(params, EPOCH_DEFAULTS)
    root = work_dir(spark, "train_transformer_classifier")
    vecs, vocab, feature = piece_splits(spark, tables_dir, root)
    model, rows = _epoch_trainer(spark, _split(vecs, "train"), _split(vecs, "test"), vocab.size, feature, p)
    model.save(spark, os.path.join(root, "model"))
    read_table(spark, tables_dir, "wordpieces").write.mode("overwrite").parquet(os.path.join(root, "model_vocab"))
    last = {k: v for k, v in rows[-1].items() if k.startswith("eval_")}
    last["epoch"] = float(rows[-1]["epoch"])
    spark.createDataFrame([(x,) for x in _results_lines(last)], "value string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(root, "results"))
    return spark.createDataFrame(
        [(r["epoch"], r["running_loss"], r["eval_loss"], r["eval_accuracy"], r["eval_f1"], r["eval_precision"],
          r["eval_recall"]) for r in rows],
        "epoch int, loss double, eval_loss double, eval_accuracy double, eval_f1 double, "
        "eval_precision double, eval_recall double")


def train_fixed_width_classifier(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Variant trainer: sequences padded to 512, 3 epochs at a constant rate in
    id order without shuffling; per-epoch loss and accuracy, and validation
    metrics when evaluation is on; per-epoch lists written as key = value lines."""
    p = check_params(params, FIXED_WIDTH_DEFAULTS)
    root = work_dir(spark, "train_fixed_width_classifier")
    vecs, vocab, feature = piece_splits(spark, tables_dir, root, width="fixed")
    model, rows = _epoch_trainer(spark, _split(vecs, "train"), _split(vecs, "test"), vocab.size, feature,
                                 {**p, "seed": 0}, shuffle=False, order_col="review_id")
    model.save(spark, os.path.join(root, "model"))
    lists = {"loss": [r["running_loss"] for r in rows], "accuracy": [r["running_accuracy"] for r in rows]}
    if p["evaluate"]:
        lists.update({"val_loss": [r["eval_loss"] for r in rows], "val_accuracy": [r["eval_accuracy"] for r in rows]})
    spark.createDataFrame([(f"{k} = {lists[k]!r}",) for k in sorted(lists)], "value string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(root, "results"))
    return spark.createDataFrame(
        [(r["epoch"], r["running_loss"], r["running_accuracy"],
          r["eval_loss"] if p["evaluate"] else None, r["eval_accuracy"] if p["evaluate"] else None) for r in rows],
        "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def draw_trials(max_jobs: int, seed: int, space: dict = SEARCH_SPACE) -> list[dict]:
    """Seeded random draws: learning rate log-uniform in its range, batch size
    uniform over its choices."""
    rng = np.random.default_rng(seed)
    lo, hi = space["learning_rate"]
    out = []
    for t in range(1, max_jobs + 1):
        lr = float(10 ** rng.uniform(np.log10(lo), np.log10(hi)))
        bs = int(rng.choice(space["batch_size"]))
        out.append({"trial_id": t, "learning_rate": lr, "batch_size": bs})
    return out


def tune_hyperparameters(spark: SparkSession, tables_dir: str, max_jobs: int = 2, parallel: int = 2,
                         seed: int = 42) -> DataFrame:
    """Random search: one trained head per draw, ``parallel`` at once; the
    objective is the trial model's mean test cross-entropy.  Each trial's model
    is saved and trials are recorded as components with their parameters."""
    root = work_dir(spark, "tune_hyperparameters")
    vecs, vocab, feature = piece_splits(spark, tables_dir, root)
    train, test = _split(vecs, "train"), _split(vecs, "test")
    draws = draw_trials(max_jobs, seed)

    def run(d):
        model, _ = TR.sgd_epochs(train, vocab.size, epochs=EPOCH_DEFAULTS["epochs"], batch_size=d["batch_size"],
                                 learning_rate=d["learning_rate"], seed=seed + d["trial_id"], feature=feature)
        model.save(spark, os.path.join(root, "trials", str(d["trial_id"]), "model"))
        return {**d, "objective": TR.softmax_metrics(test, model)["loss"]}

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, draws))
    best = min(results, key=lambda r: (r["objective"], r["trial_id"]))["trial_id"]
    tuning_job = f"tune-{uuid.uuid4().hex[:12]}"
    comps = [(f"{tuning_job}-trial-{r['trial_id']}", "Training", "transformer", tuning_job) for r in results]
    spark.createDataFrame(comps, "component_id string, job_type string, family string, tuning_job string") \
        .write.mode("overwrite").parquet(os.path.join(root, "components"))
    params = [(f"{tuning_job}-trial-{r['trial_id']}", i, k, str(r[k]))
              for r in results for i, k in enumerate(("learning_rate", "batch_size"))]
    spark.createDataFrame(params, "component_id string, seq long, name string, value string") \
        .write.mode("overwrite").parquet(os.path.join(root, "param_log"))
    return spark.createDataFrame(
        [(r["trial_id"], r["learning_rate"], r["batch_size"], r["objective"], r["trial_id"] == best) for r in results],
        "trial_id int, learning_rate double, batch_size int, objective double, is_best boolean")


def tune_on_validation(spark: SparkSession, tables_dir: str, max_jobs: int = 2, parallel: int = 2, epochs: int = 3,
                       warmup: int = 500, seed: int = 42) -> DataFrame:
    """Choose learning rate and batch size on a validation split, then train the best
    on train and validation rows together and test that model once.

    Trials use the same warm-up and decay as the final training.  One row per epoch
    of the final training; only the last one has test metrics.  The trial table and
    the final model are saved.  Test rows are first read when that model is done."""
    root = work_dir(spark, "tune_on_validation")
    vecs = hashed_splits(spark, tables_dir, root, validation_size=TEST_SIZE)
    feature = {"type": "hashed", "dim": FT.HASH_DIM}

    def fit(rows: DataFrame, trial: dict, on_epoch=None) -> tuple[TR.LinearModel, list[dict]]:
        return TR.sgd_epochs(rows, FT.HASH_DIM, epochs=epochs, batch_size=trial["batch_size"], seed=seed, feature=feature,
                             learning_rate=TR.warmup_decay(trial["learning_rate"], warmup), on_epoch=on_epoch)

    def run(trial: dict) -> dict:
        model, _ = fit(_split(vecs, "train"), trial)
        return {**trial, "validation_loss": TR.softmax_metrics(_split(vecs, "validation"), model)["loss"]}

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        trials = list(pool.map(run, draw_trials(max_jobs, seed)))
    spark.createDataFrame([(t["trial_id"], t["learning_rate"], t["batch_size"], t["validation_loss"]) for t in trials],
                          "trial_id int, learning_rate double, batch_size int, validation_loss double") \
        .write.mode("overwrite").parquet(os.path.join(root, "trials"))
    best = min(trials, key=lambda t: (t["validation_loss"], t["trial_id"]))

    known = vecs.filter(F.col("split") != "test")
    model, history = fit(known, best, lambda epoch, model, stats: {"train_loss": TR.softmax_metrics(known, model)["loss"]})
    model.save(spark, os.path.join(root, "model"))
    scored = TR.score_softmax(_split(vecs, "test"), model).withColumn("score", F.get("probability", 1)).withColumn("run_id", F.lit("final"))
    auc = M.ranking_auc(scored).first()["ranking_auc"]
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    tested = {epochs: (accuracy, auc)}
    return spark.createDataFrame(
        [(h["epoch"], h["batches"], h["learning_rate"], best["learning_rate"], best["batch_size"], h["train_loss"],
          *tested.get(h["epoch"], (None, None))) for h in history],
        "epoch int, batches long, learning_rate double, peak_rate double, batch_size int, train_loss double, "
        "test_accuracy double, test_auc double")


# ------------------------------------------------------------ families

def fit_family(family: str, train: DataFrame, dim: int, feature: dict):
    """Train one model family on ``indices, values, label`` rows."""
    if family == "svm":
        return TR.calibrate(train, folds=5, dim=dim, feature=feature)
    if family == "transformer":
        model, _ = TR.sgd_epochs(train, dim, epochs=EPOCH_DEFAULTS["epochs"],
                                 batch_size=EPOCH_DEFAULTS["train_batch_size"],
                                 learning_rate=EPOCH_DEFAULTS["learning_rate"], feature=feature)
        return model
    raise ValueError(f"unknown model family {family!r}")


def family_scores(family: str, model: TR.LinearModel, vecs: DataFrame) -> DataFrame:
    """``review_id, label, scores, score, prediction`` for a family's model:
    logits for transformer heads, calibrated probabilities for SVMs (whose
    prediction is the margin's sign)."""
    if family == "svm":
        m = model.margin()
        return vecs.select("review_id", "label", model.calibrated(m).alias("scores"),
                           (m > 0).cast("int").alias("prediction")).withColumn("score", F.get("scores", 1))
    logits = model.scores()
    return vecs.select("review_id", "label", logits.alias("scores")).withColumn(
        "score", F.get(softmax(F.col("scores")), 1)).withColumn(
        "prediction", (F.get("scores", 1) > F.get("scores", 0)).cast("int"))


def compare_model_families(spark: SparkSession, tables_dir: str, families=("transformer", "svm")) -> DataFrame:
    """Both families trained on one shared split and feature table, evaluated
    side by side; recorded as trials of one experiment and registered in one
    model group."""
    root = work_dir(spark, "compare_model_families")
    vecs = hashed_splits(spark, tables_dir, root)
    train, test = _split(vecs, "train"), _split(vecs, "test")
    feature = {"type": "hashed", "dim": FT.HASH_DIM}

    def one(family):
        model = fit_family(family, train, FT.HASH_DIM, feature)
        model.save(spark, os.path.join(root, "models", family))
        return family, family_scores(family, model, test).withColumn("family", F.lit(family))

    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        scored = list(pool.map(one, families))
    preds = scored[0][1]
    for _, df in scored[1:]:
        preds = preds.unionByName(df)
    preds = _materialize(preds, os.path.join(root, "predictions"))
    counts = M.with_binary_metrics(M.confusion_counts(preds, by=["family"]))
    auc = M.ranking_auc(preds, by=["family"])
    out = counts.join(auc, on="family").select(
        "family", F.col("rows").alias("test_rows"), "accuracy", "f1", "precision", "recall",
        F.col("prediction_auc").alias("roc_auc"), "ranking_auc")
    experiment = f"compare-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(experiment, f"{experiment}-{f}", f"{experiment}-{f}-train", f) for f in families],
                          "experiment string, trial string, component_id string, family string") \
        .write.mode("overwrite").parquet(os.path.join(root, "trials"))
    spark.createDataFrame([(experiment + "-models", i + 1, f"{experiment}-{f}-train", "PendingManualApproval",
                            os.path.join(root, "models", f)) for i, f in enumerate(families)],
                          "model_group string, version int, run_id string, status string, model_path string") \
        .write.mode("overwrite").parquet(os.path.join(root, "registry"))
    return out


def train_evaluate_register(spark: SparkSession, tables_dir: str, family: str = "transformer",
                            threshold: float = 0.0, group: str | None = None,
                            tracking_dir: str | None = None) -> DataFrame:
    """Preprocess, train one family, write its evaluation report, gate on the
    report's accuracy and register the model as the group's next version,
    pending approval.  No row when the gate fails.

    Encoded splits are stored and both families train on them.  The three runs are
    appended to the tracking tables in ``tracking_dir`` (default: a new folder)."""
    root = work_dir(spark, "train_evaluate_register")
    tracker = RunTracker(spark, tracking_dir or os.path.join(root, "tracking"))
    token = uuid.uuid4().hex[:12]
    trial = [(f"workflow-{token}", family)]
    begun = datetime.now(timezone.utc)
    events = read_table(spark, tables_dir, "model_packages")
    group = group or R.busiest_group(events)
    vecs, vocab, feature = piece_splits(spark, tables_dir, root)
    tracker.add(f"preprocess-{token}", "Processing", begun, trial,
                params={"train-test-split-ratio": TEST_SIZE, "max-length": MAX_LENGTH, "vocabulary-size": vocab.size})
    begun = datetime.now(timezone.utc)
    model = fit_family(family, _split(vecs, "train"), vocab.size, feature)
    run_id = f"{family}-train-{token}"
    model_path = os.path.join(root, "model")
    model.save(spark, model_path)
    settings = {k: EPOCH_DEFAULTS[k] for k in ("epochs", "train_batch_size", "learning_rate")} if family == "transformer" else {"C": 1.0}
    tracker.add(run_id, "Training", begun, trial, family, params={"family": family, **settings})
    begun = datetime.now(timezone.utc)
    scored = family_scores(family, model, _split(vecs, "test")).withColumn("run_id", F.lit(run_id))
    report = M.evaluation_report(scored)
    report_path = os.path.join(root, "evaluation")
    write_reports(report, report_path)
    gate = R.quality_gate(spark.read.text(report_path).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("written_at"), F.col("value").alias("report")),
        threshold)
    new = R.next_versions(gate, events, group)
    rows = new.collect()
    if rows:
        spark.createDataFrame([(r.model_group, r.version, r.run_id, r.status, r.accuracy, r.report, model_path)
                               for r in rows],
                              "model_group string, version int, run_id string, status string, accuracy double, "
                              "report string, model_path string") \
            .write.mode("append").parquet(os.path.join(root, "registry"))
    evaluated = gate.where("accuracy is not null").first()
    tracker.add(f"evaluate-{token}", "Evaluation", begun, trial, family, params={"threshold": threshold, "report": report_path},
                metrics={"accuracy": evaluated["accuracy"]} if evaluated else {})
    tracker.save()
    return new.select("model_group", "version", "run_id", "status", "accuracy")


def train_svm_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM with calibrated probabilities trained on the corpus's own
    train split and applied to its test split; model and calibration saved."""
    root = work_dir(spark, "train_svm_classifier")
    clean = clean_corpus(spark, tables_dir)
    vecs = _materialize(FT.embed_hashed(clean, keep=["review_id", "split", "label"]), os.path.join(root, "vectors"))
    model = TR.calibrate(_split(vecs, "train"))
    model.save(spark, os.path.join(root, "model"))
    m = model.margin()
    return _split(vecs, "test").select(
        "review_id", "label",
        F.when(F.col("indices").isNotNull(), m).alias("margin"),
        F.when(F.col("indices").isNotNull(), model.calibrated(m)).alias("probability"),
        F.when(F.col("indices").isNotNull(), (m > 0).cast("int")).alias("prediction"))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a head on word pieces, save it with its vocabulary, reload both
    and score the test split again: ``review_id, score, reloaded_score, same``."""
    root = work_dir(spark, "model_round_trip")
    vecs, vocab, feature = piece_splits(spark, tables_dir, root)
    model = TR.SoftmaxHead(dim=vocab.size, feature=feature).fit(_split(vecs, "train"))
    path = os.path.join(root, "model")
    model.save(spark, path)
    read_table(spark, tables_dir, "wordpieces").write.mode("overwrite").parquet(os.path.join(root, "model_vocab"))
    reloaded = TR.LinearModel.load(spark, path)
    from polarity.operators.tokens import Vocabulary
    vocab2 = Vocabulary(spark, spark.read.parquet(os.path.join(root, "model_vocab")))
    fresh = encode_split(clean_corpus(spark, tables_dir), vocab2,
                         stage_path=os.path.join(root, "reloaded_unpadded")).filter(F.col("split") == "test")
    vecs2 = FT.embed_pieces(fresh, reloaded.feature["skip"], keep=["review_id", "label"])
    before = TR.score_softmax(_split(vecs, "test"), model).select("review_id", F.get("probability", 1).alias("score"))
    after = TR.score_softmax(vecs2, reloaded).select("review_id", F.get("probability", 1).alias("reloaded_score"))
    return before.join(after, on="review_id", how="full").withColumn(
        "same", F.col("score") == F.col("reloaded_score"))
