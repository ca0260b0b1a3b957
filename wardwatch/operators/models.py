"""Severity classifiers and resolution-time regressors as ML pipelines.

Every candidate is one ``Pipeline``: categorical encoders fitted on the
training rows only (unseen levels encode as all zeros), optional scaling and
the estimator. The fitted ``PipelineModel`` is what gets saved, so scoring
always applies the same encoders and scaler as training. Training data stays
distributed; only model parameters reach the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.scoring import NUMBER_DEFAULTS, classification_report, regression_metrics
from wardwatch.operators.trees import BoostedTrees, DeepForest
from wardwatch.operators.validation import SEVERITIES

SEVERITY_CATEGORICAL = ["category"]
SEVERITY_NUMERIC = ["repeat_count", "category_30d_count", "ward_30d_count", "ward_workload",
                    "description_length", "hour_of_day"]
RESOLUTION_CATEGORICAL = ["category", "department", "severity", "ward"]
RESOLUTION_NUMERIC = ["repeat_count", "description_length", "hour_of_day", "day_of_week", "month",
                      "ward_workload"]
NULL_LEVEL = "__null__"
SEED = 42
# Trees of a forest, and rounds of boosting.
TREES = 200
# Alphabetical label order, as the label encoder assigns it.
SEVERITY_LABELS = sorted(SEVERITIES)

SEVERITY_MODELS = ["severity_logistic", "severity_forest", "severity_boosted"]
RESOLUTION_MODELS = ["resolution_linear", "resolution_forest", "resolution_boosted"]
MIN_RESOLUTION_ROWS = 20


def _encoders(categorical: list[str], null_as_level: bool):
    stages, encoded = [], []
    for c in categorical:
        src = f"_{c}_level" if null_as_level else c
        stages.append(StringIndexer(inputCol=src, outputCol=f"_{c}_idx", handleInvalid="keep"))
        encoded.append(f"_{c}_vec")
    # The last slot of each encoder is the "unseen" level; dropping it makes unseen values all zeros.
    stages.append(OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical], outputCols=encoded, dropLast=True))
    return stages, encoded


def prepare_rows(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """NULL numbers take their defaults; NULL categories become a level of their own."""
    t = df
    for c in numeric:
        t = t.withColumn(c, F.coalesce(F.col(c), F.lit(NUMBER_DEFAULTS.get(c, 0))).cast("double"))
    for c in categorical:
        t = t.withColumn(f"_{c}_level", F.coalesce(F.col(c), F.lit(NULL_LEVEL)))
    return t


def severity_pipeline(name: str, trees: int = TREES) -> Pipeline:
    # Indexed over all names, so that a class which the training rows lack does not shift the others.
    label = StringIndexerModel.from_labels(SEVERITY_LABELS, inputCol="severity", outputCol="label", handleInvalid="keep")
    enc, vecs = _encoders(SEVERITY_CATEGORICAL, null_as_level=False)
    levels = [f"_{c}_idx" for c in SEVERITY_CATEGORICAL]
    if name == "severity_logistic":
        stages = [*enc, VectorAssembler(inputCols=vecs + SEVERITY_NUMERIC, outputCol="features"),
                  StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True),
                  LogisticRegression(featuresCol="scaled", family="multinomial", maxIter=2000, regParam=1e-4)]
    elif name == "severity_forest":
        stages = [*enc[:-1], DeepForest(levels, SEVERITY_NUMERIC, "label", len(SEVERITY_LABELS), trees, least=1, tried=3, seed=SEED, row_id="complaint_id")]
    elif name == "severity_boosted":
        stages = [*enc[:-1], BoostedTrees(levels, SEVERITY_NUMERIC, "label", len(SEVERITY_LABELS), trees, depth=5, rate=0.1, row_id="complaint_id")]
    else:
        raise ValueError(name)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_severity", labels=SEVERITY_LABELS)
    return Pipeline(stages=[label, *stages, decode])


def resolution_pipeline(name: str, trees: int = TREES) -> Pipeline:
    enc, vecs = _encoders(RESOLUTION_CATEGORICAL, null_as_level=True)
    levels, days = [f"_{c}_idx" for c in RESOLUTION_CATEGORICAL], "resolution_time_days"
    if name == "resolution_linear":
        stages = [*enc, VectorAssembler(inputCols=vecs + RESOLUTION_NUMERIC, outputCol="features"),
                  LinearRegression(labelCol=days, regParam=0.0, fitIntercept=True)]
    elif name == "resolution_forest":
        stages = [*enc[:-1], DeepForest(levels, RESOLUTION_NUMERIC, days, 0, trees, least=2, tried=len(levels + RESOLUTION_NUMERIC), seed=SEED, row_id="complaint_id")]
    elif name == "resolution_boosted":
        stages = [*enc[:-1], BoostedTrees(levels, RESOLUTION_NUMERIC, days, 0, trees, depth=3, rate=0.05, row_id="complaint_id")]
    else:
        raise ValueError(name)
    return Pipeline(stages=stages)


def severity_rows(features: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the severity task with model inputs prepared."""
    s = split.where(F.col("task") == "severity").select("complaint_id", "is_test")
    rows = prepare_rows(features.join(s, "complaint_id"), SEVERITY_CATEGORICAL, SEVERITY_NUMERIC)
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


def resolution_rows(features: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = split.where(F.col("task") == "resolution").select("complaint_id", "is_test")
    rows = prepare_rows(features.join(s, "complaint_id"), RESOLUTION_CATEGORICAL, RESOLUTION_NUMERIC)
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


def severity_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``complaint_id, actual, predicted`` for labelled rows."""
    return model.transform(rows).select("complaint_id", F.col("severity").alias("actual"),
                                        F.col("predicted_severity").alias("predicted"))


def resolution_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("complaint_id", F.col("resolution_time_days").alias("actual"),
                                        F.col("prediction").alias("predicted"))


def severity_scores(pairs: DataFrame) -> dict[str, float]:
    """Accuracy, macro and weighted F1 of prediction pairs (from the classification report)."""
    report = {r.label: r for r in classification_report(pairs).collect()}
    return {"accuracy": report["accuracy"].precision, "macro_f1": report["macro avg"].f1_score,
            "weighted_f1": report["weighted avg"].f1_score}


def resolution_scores(pairs: DataFrame) -> dict[str, float]:
    r = regression_metrics(pairs).first()
    return {"mae": r.mae, "rmse": r.rmse, "r2": r.r2}


def choose(scores: dict[str, dict[str, float]], metric: str, higher_is_better: bool) -> str:
    """The best candidate by ``metric``; the first listed wins a tie."""
    best = None
    for name, s in scores.items():
        v = s[metric] if s[metric] is not None else (float("-inf") if higher_is_better else float("inf"))
        if best is None or (v > best[1] if higher_is_better else v < best[1]):
            best = (name, v)
    return best[0]


class ModelStore:
    """Saved pipelines of one model folder, one version per save.

    A save writes a new version folder and then records it in the folder's
    commit log; loading takes the newest recorded version. Old versions are
    kept, and a save that stops midway is never loaded.
    """

    def __init__(self, spark, folder: str):
        from wardwatch.sources.snapshots import SnapshotStore

        self.folder = folder
        self.log = SnapshotStore(spark, os.path.join(folder, "_versions"))

    def save(self, task: str, model: PipelineModel, metrics: DataFrame | None = None) -> str:
        """Save a model, and with it the figures of the candidates that it was chosen from."""
        path = os.path.join(self.folder, task, f"v-{uuid.uuid4().hex[:12]}")
        model.write().save(path)
        figures = {} if metrics is None else {f"{task}_metrics": metrics}
        self.log.commit(appends={task: self.log.spark.createDataFrame([(path,)], "path string")} | figures)
        return path

    def load(self, task: str) -> PipelineModel | None:
        versions = self.log.read_latest_part(task)
        if versions is None:
            return None
        return PipelineModel.load(versions.first().path)


def score_requests(checked: DataFrame, severity_model: PipelineModel, resolution_model: PipelineModel) -> DataFrame:
    """Predictions of saved models for the valid scoring requests, each by its kind.

    Chained requests get their days from the predicted severity. A column that a kind does not ask for is NULL.
    """
    kind = F.col("kind")
    rows = checked.where("valid").withColumn("ward", F.col("ward_code"))
    rows = severity_model.transform(prepare_rows(rows, SEVERITY_CATEGORICAL, SEVERITY_NUMERIC)).select(
        "request_id", "kind", "category", "department", "ward", *dict.fromkeys(SEVERITY_NUMERIC + RESOLUTION_NUMERIC),
        F.when(kind == "resolution", F.col("severity")).otherwise(F.col("predicted_severity")).alias("severity"))
    days = F.bround(F.greatest(F.col("prediction"), F.lit(0.0)), 2)
    return resolution_model.transform(prepare_rows(rows, RESOLUTION_CATEGORICAL, RESOLUTION_NUMERIC)).select(
        "request_id", "kind", F.when(kind != "resolution", F.col("severity")).alias("predicted_severity"),
        F.when(kind != "severity", days).alias("predicted_resolution_days"))


def residuals(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Errors of predicted resolution days for each level of each categorical feature; NULL is a level of its own."""
    error = F.col("actual") - F.col("predicted")
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("level")) for c in RESOLUTION_CATEGORICAL]))
    rows = predictions.join(features.select("complaint_id", *RESOLUTION_CATEGORICAL), "complaint_id").select(error.alias("_e"), levels.alias("_l"))
    return rows.groupBy("_l.dimension", "_l.level").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("_e").alias("mean_residual"), F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"))


def batch_predict(features: DataFrame, severity_model: PipelineModel, resolution_model: PipelineModel) -> DataFrame:
    """Predicted severity and days for every feature row; days use the actual severity."""
    sev_rows = prepare_rows(features, SEVERITY_CATEGORICAL, SEVERITY_NUMERIC)
    sev = severity_model.transform(sev_rows).select("complaint_id", "predicted_severity")
    res_rows = prepare_rows(features, RESOLUTION_CATEGORICAL, RESOLUTION_NUMERIC)
    days = resolution_model.transform(res_rows).select(
        "complaint_id", F.bround(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("predicted_resolution_days"))
    return sev.join(days, "complaint_id")
