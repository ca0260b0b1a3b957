"""Model training, evaluation and scoring jobs over a table folder.

Every candidate is fitted once per session and table folder. The queries for
single models fit only their own; the selection, the evaluation and the
diagnostics share the fits of all candidates. The chosen pipelines are saved to a model
folder under the checkpoint root and loaded back for batch scoring.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import features as Fe
from wardwatch.operators import models as Ml
from wardwatch.operators import scoring as S
from wardwatch.operators import warehouse as W
from wardwatch.plans.modelling import FEATURE_TABLES, feature_table
from wardwatch.session import Materializer, checkpoint_root, scratch_path
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables, table_version

_FITTED: dict[tuple, dict] = {}


def model_store(spark: SparkSession, root: str) -> Ml.ModelStore:
    key = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return Ml.ModelStore(spark, os.path.join(checkpoint_root(spark), "models", key))


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, FEATURE_TABLES), "data")
    if key not in _FITTED:
        store = Materializer(spark, "training-data")
        feats = store.save(feature_table(spark, root), "features")
        split = store.save(Fe.train_test_split(feats), "split")
        _FITTED[key] = {"features": feats, "split": split}
    d = _FITTED[key]
    return d["features"], d["split"]


def _task_rows(spark: SparkSession, root: str, task: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a task, cached."""
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, FEATURE_TABLES), task, "rows")
    if key not in _FITTED:
        train, test = (Ml.severity_rows if task == "severity" else Ml.resolution_rows)(*_prepared(spark, root))
        train, test = train.persist(), test.persist()
        if task == "resolution" and train.count() + test.count() < Ml.MIN_RESOLUTION_ROWS:
            raise ValueError(f"need at least {Ml.MIN_RESOLUTION_ROWS} rows with resolution days")
        _FITTED[key] = {"cached": [train, test]}
    return tuple(_FITTED[key]["cached"])


def fit_model(spark: SparkSession, root: str, name: str, trees: int = Ml.TREES) -> tuple[PipelineModel, DataFrame]:
    """One candidate, fitted on the training rows, and its predictions for the test rows."""
    task = "severity" if name.startswith("severity") else "resolution"
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, FEATURE_TABLES), name, trees)
    if key not in _FITTED:
        train, test = _task_rows(spark, root, task)
        make, predict = ((Ml.severity_pipeline, Ml.severity_predictions) if task == "severity" else
                         (Ml.resolution_pipeline, Ml.resolution_predictions))
        model = make(name, trees).fit(train)
        _FITTED[key] = {"model": model, "cached": [predict(model, test).persist()]}
    return _FITTED[key]["model"], _FITTED[key]["cached"][0]


def fit_task(spark: SparkSession, root: str, task: str, trees: int = Ml.TREES) -> dict:
    """Fit every candidate of ``task`` on the training rows and score it on the test rows."""
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, FEATURE_TABLES), task, trees)
    if key in _FITTED:
        return _FITTED[key]
    names, score = (Ml.SEVERITY_MODELS, Ml.severity_scores) if task == "severity" else (Ml.RESOLUTION_MODELS, Ml.resolution_scores)
    _, test = _task_rows(spark, root, task)

    def fit_and_score(name: str) -> tuple:
        model, preds = fit_model(spark, root, name, trees)
        return model, preds, score(preds)

    # A candidate has steps that leave most of a cluster idle: they are fitted side by side.
    with ThreadPoolExecutor(len(names)) as pool:
        models, preds, scores = (dict(zip(names, part)) for part in zip(*pool.map(fit_and_score, names)))
    chosen = Ml.choose(scores, "weighted_f1" if task == "severity" else "mae", task == "severity")
    _FITTED[key] = {"models": models, "preds": preds, "scores": scores, "chosen": chosen, "test_rows": test.count()}
    return _FITTED[key]


def forget_fits() -> None:
    """Drop all fitted models of this process and the rows cached for them."""
    for fit in _FITTED.values():
        for rows in fit.get("cached", []):
            rows.unpersist()
    _FITTED.clear()


def _model_predictions(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return fit_model(spark, root, name)[1]

    query.__name__ = name
    query.__doc__ = f"Test-row predictions of the {name.replace('_', ' ')} model."
    return query


severity_logistic = _model_predictions("severity_logistic")
severity_forest = _model_predictions("severity_forest")
severity_boosted = _model_predictions("severity_boosted")
resolution_linear = _model_predictions("resolution_linear")
resolution_forest = _model_predictions("resolution_forest")
resolution_boosted = _model_predictions("resolution_boosted")


def train_severity(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Candidate scores and the chosen severity model, which is saved with its encoders and scaler."""
    fit = fit_task(spark, root, "severity", trees)
    rows = [(n, fit["test_rows"], s["accuracy"], s["weighted_f1"], n == fit["chosen"])
            for n, s in fit["scores"].items()]
    metrics = spark.createDataFrame(rows, "model string, test_rows long, accuracy double, weighted_f1 double, chosen boolean")
    model_store(spark, root).save("severity", fit["models"][fit["chosen"]], metrics)
    return metrics


def train_resolution(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Candidate scores and the chosen resolution-time model, which is saved with its encoders."""
    fit = fit_task(spark, root, "resolution", trees)
    rows = [(n, fit["test_rows"], s["mae"], s["rmse"], s["r2"], n == fit["chosen"]) for n, s in fit["scores"].items()]
    metrics = spark.createDataFrame(rows, "model string, test_rows long, mae double, rmse double, r2 double, chosen boolean")
    model_store(spark, root).save("resolution", fit["models"][fit["chosen"]], metrics)
    return metrics


def baseline_scores(spark: SparkSession, root: str) -> dict[str, dict[str, float]]:
    _, split = _prepared(spark, root)
    return {"baseline_most_frequent": Ml.severity_scores(S.baseline_most_frequent(split)),
            "baseline_mean": Ml.resolution_scores(S.baseline_mean(split))}


def evaluate_models(spark: SparkSession, root: str, metrics_path: str | None = None, trees: int = Ml.TREES) -> DataFrame:
    """Every candidate beside its baseline on the same test rows, rounded to 4 places.

    With ``metrics_path`` the same figures are also written as one JSON document.
    """
    sev, res = fit_task(spark, root, "severity", trees), fit_task(spark, root, "resolution", trees)
    base = baseline_scores(spark, root)
    rows = []
    for task, fit, baseline, metrics in [("severity", sev, "baseline_most_frequent", ["accuracy", "macro_f1", "weighted_f1"]),
                                          ("resolution", res, "baseline_mean", ["mae", "rmse", "r2"])]:
        for name, s in [*fit["scores"].items(), (baseline, base[baseline])]:
            rows += [(task, name, m, None if s[m] is None else round(s[m], 4)) for m in metrics]
    if metrics_path:
        doc = {"dataset": root, "rows": _prepared(spark, root)[0].count(),
               "metrics": {t: {m: {k: v for (tt, mm, k, v) in rows if tt == t and mm == m}
                               for (tt, m, _, _) in rows if tt == t} for t in ("severity", "resolution")}}
        spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.text(metrics_path)
    return spark.createDataFrame(rows, "task string, model string, metric string, value double")


def model_diagnostics(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Confusion counts of the chosen severity model on the test rows, all 16 pairs."""
    fit = fit_task(spark, root, "severity", trees)
    pairs = fit["preds"][fit["chosen"]]
    labels = spark.createDataFrame([(a, p) for a in Ml.SEVERITY_LABELS for p in Ml.SEVERITY_LABELS],
                                   "actual string, predicted string")
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    return labels.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _saved_models(spark: SparkSession, root: str, trees: int = Ml.TREES):
    store = model_store(spark, root)
    sev, res = store.load("severity"), store.load("resolution")
    if sev is None:
        train_severity(spark, root, trees)
        sev = store.load("severity")
    if res is None:
        train_resolution(spark, root, trees)
        res = store.load("resolution")
    return sev, res


def batch_predict(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Score every feature row with the saved severity and resolution models."""
    sev, res = _saved_models(spark, root, trees)
    return Ml.batch_predict(_prepared(spark, root)[0], sev, res)


def score_requests(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Score the valid scoring requests with the saved models; the others are published with their failed fields."""
    sev, res = _saved_models(spark, root, trees)
    checked = S.validate_scoring_requests(Tables(spark, root).scoring_requests)
    store = SnapshotStore(spark, scratch_path(spark, "scored-requests"))
    store.commit(snapshots={"scores": Ml.score_requests(checked, sev, res),
                            "score_rejects": checked.where(~F.col("valid")).select("request_id", "kind", "failed")})
    return store.read("scores")


def resolution_residuals(spark: SparkSession, root: str, trees: int = Ml.TREES) -> DataFrame:
    """Where the chosen resolution-time model is biased: its test errors by category, department, severity and ward."""
    fit = fit_task(spark, root, "resolution", trees)
    return Ml.residuals(fit["preds"][fit["chosen"]], _prepared(spark, root)[0])


def nightly_model_refresh(spark: SparkSession, root: str, out: str | None = None, trees: int = Ml.TREES) -> DataFrame:
    """Rebuild features, retrain both models, score every complaint and merge into the facts.

    Writes the feature and geo tables (CSV), the saved models, the metrics
    document, the prediction table (CSV) and the updated fact snapshot under
    ``out`` (a new folder under the checkpoint root by default).
    """
    from wardwatch.plans.warehouse_reports import warehouse

    # Every run writes into a folder of its own, so nothing earlier is replaced.
    out = os.path.join(out or os.path.join(checkpoint_root(spark), "nightly"), f"run-{uuid.uuid4().hex[:12]}")
    forget_fits()  # this job always builds its features and models anew
    feats = _prepared(spark, root)[0]
    feats.write.option("header", True).csv(os.path.join(out, "features"))
    Fe.geo_table(feats).write.option("header", True).csv(os.path.join(out, "geo"))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda task: fit_task(spark, root, task, trees), ("severity", "resolution")))
    train_severity(spark, root, trees)
    train_resolution(spark, root, trees)
    evaluate_models(spark, root, os.path.join(out, "metrics"), trees)
    preds = batch_predict(spark, root, trees)
    preds.write.option("header", True).csv(os.path.join(out, "predictions"))
    saved = spark.read.schema("complaint_id long, predicted_severity string, predicted_resolution_days double") \
        .option("header", True).csv(os.path.join(out, "predictions"))
    facts = W.merge_predictions(warehouse(spark, root).facts.select(*W.FACT_COLUMNS), saved)
    facts.write.parquet(os.path.join(out, "fact_complaints"))
    return spark.read.parquet(os.path.join(out, "fact_complaints")).select(
        "complaint_id", "predicted_severity", "predicted_resolution_days")
