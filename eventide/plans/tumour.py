"""Tumour jobs: leaf-budget boosting, squared-error boosting, gated promotion,
cross-validated tuning, model save and reload, and user-model batch scoring."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import hash_unit, round_half_down
from eventide.models import boosting as B
from eventide.models import registry
from eventide.models import trees as T
from eventide.models.tuning import Dim, median_prune, random_trials
from eventide.operators import splits
from eventide.operators.features import quantile_cuts
from eventide.operators.metrics import evaluate_binary, roc_auc
from eventide.plans.prep import export_splits, tumour_split
from eventide.plans.profiles import TUMOUR_FEATURES, tumour_rows
from eventide.session import workspace_path
from eventide.sources.sinks import write_table
from eventide.sources.tables import load

SEED = 42
FEATURES = TUMOUR_FEATURES
LEAFWISE = B.BoostParams(objective="binary", rounds=100, eta=0.1, max_depth=0, num_leaves=31,
                         min_data=20, reg_alpha=0.0, reg_lambda=0.0, min_child_weight=1e-3,
                         min_gain=0.0, subsample=0.8, bagging_freq=1, colsample_bytree=0.9,
                         early_stopping=10, metric="logloss", seed=SEED)
GATE = 0.5
MODEL_NAME = "tumour_leafwise"
# Search ranges of the leaf-budget booster in cross-validation.
CV_SPACE = [Dim("num_leaves", 4, 64, "int"), Dim("min_data_in_leaf", 5, 50, "int"),
            Dim("lambda_l1", 1e-3, 10.0, "log"), Dim("lambda_l2", 1e-3, 10.0, "log"),
            Dim("min_gain_to_split", 0.0, 1.0), Dim("bagging_fraction", 0.5, 1.0),
            Dim("feature_fraction", 0.5, 1.0)]


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired rows with the 30% hold-out; 20% of the training rows validate early stopping."""
    held = tumour_split(tumour_rows(spark, data_dir))
    valid = hash_unit(SEED + 1, F.col("sample_id")) < 0.2
    return held.withColumn("role", F.when(F.col("split") == "test", T.ROLE_TEST)
                           .when(valid, T.ROLE_VALID).otherwise(T.ROLE_TRAIN))


def _binned(rows: DataFrame, role=None) -> tuple[DataFrame, dict]:
    cuts = T.cuts_from_table(quantile_cuts(rows.where(F.col("split") == "train"), FEATURES, 256))
    role = F.col("role") if role is None else role
    return B.prepare_rows(rows, "sample_id", F.col("diagnosis"), FEATURES, cuts, role).persist(), cuts


def _test_scores(binned: DataFrame, model: dict) -> DataFrame:
    scored = B.score_binned(binned.where(F.col("_role") == T.ROLE_TEST), model, len(FEATURES),
                            ["_key", "_y"])
    return scored.select(F.col("_key").alias("sample_id"), F.col("_y").cast("bigint").alias("diagnosis"),
                         F.col("probs")[1].alias("probability")).withColumn(
        "predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def fit_leafwise(spark: SparkSession, data_dir: str):
    rows = split_rows(spark, data_dir).persist()
    binned, cuts = _binned(rows)
    models, history = B.fit_boosted(binned, len(FEATURES), [LEAFWISE])
    model = models[0]
    model["features"], model["cuts"] = list(FEATURES), cuts
    return rows, binned, model, history


def train_boosted_leafwise_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, binned, model, _ = fit_leafwise(spark, data_dir)
    return _test_scores(binned, model)


def train_boosted_regressor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rounds of squared-error boosting (MLlib), rounded to a class at 0.5 down."""
    rows = tumour_split(tumour_rows(spark, data_dir)).na.fill(0.0, list(FEATURES))
    train = rows.where(F.col("split") == "train").withColumn("label", F.col("diagnosis").cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            GBTRegressor(labelCol="label", maxIter=20, seed=SEED)])
    model = pipe.fit(train)
    scored = model.transform(rows.where(F.col("split") == "test"))
    pred = F.least(F.greatest(round_half_down(F.col("prediction")), F.lit(0)), F.lit(1))
    return scored.select("sample_id", "diagnosis", F.col("prediction").alias("score"),
                         pred.cast("int").alias("predicted"))


def train_eval_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair, split (exporting CSV folders), train, evaluate, and promote past the gate."""
    rows, binned, model, history = fit_leafwise(spark, data_dir)
    export_splits(rows, list(FEATURES), "diagnosis", workspace_path(spark, "exports", "tumour_splits"))
    scored = _test_scores(binned, model).persist()
    metrics = evaluate_binary(scored, "diagnosis", "probability", "predicted").first()
    promoted = metrics["accuracy"] is not None and metrics["accuracy"] > GATE
    B.save_json(spark, model, registry.model_path(spark, MODEL_NAME))
    if promoted:
        registry.set_aliases(spark, MODEL_NAME, ["tumour_production"])
    out = spark.createDataFrame([(metrics["rows"], metrics["accuracy"], metrics["roc_auc"], promoted)],
                                "test_rows bigint, accuracy double, roc_auc double, promoted boolean")
    return write_table(out, "tumour_evaluation")


def cross_validate_table(spark: SparkSession, data_dir: str, n_trials: int = 8,
                         k: int = 5, rounds: int = 30) -> DataFrame:
    """Five-fold log loss of leaf-budget settings on stratified folds, with median pruning.

    Every (trial, fold) fit is a slot of one joint fit: a slot trains on the
    other four folds and is scored on its own. Pruning then applies the median
    rule fold by fold (a trial stops when its running mean is worse than the
    median of earlier trials at that fold).
    """
    rows = tumour_rows(spark, data_dir)
    folds = splits.stratified_folds(rows, "sample_id", "diagnosis", k, SEED)
    cuts = T.cuts_from_table(quantile_cuts(folds, FEATURES, 256))
    binned = B.prepare_rows(folds, "sample_id", F.col("diagnosis"), FEATURES, cuts,
                            F.col("fold")).persist()
    settings = random_trials(CV_SPACE, n_trials, SEED)
    params = []
    for s in settings:
        for f in range(k):
            params.append(B.BoostParams(
                objective="binary", rounds=rounds, eta=0.1, max_depth=0,
                num_leaves=int(s["num_leaves"]), min_data=int(s["min_data_in_leaf"]),
                reg_alpha=s["lambda_l1"], reg_lambda=s["lambda_l2"], min_gain=s["min_gain_to_split"],
                subsample=s["bagging_fraction"], colsample_bytree=s["feature_fraction"],
                metric="logloss", seed=SEED, holdout_role=f))
    _, history = B.fit_boosted(binned, len(FEATURES), params, auc_roles=())
    final = {}
    for t, r, role, metric, v in history:
        trial, fold = divmod(t, k)
        if r == rounds and metric == "logloss" and role == fold:
            final[(trial, fold)] = v
    running = {t: [final[(t, f)] for f in range(k)] for t in range(n_trials)}
    done = median_prune(running)
    out = [(t + 1, done[t], float(np.mean(running[t][:done[t]])), done[t] < k) for t in range(n_trials)]
    return spark.createDataFrame(out, "trial int, folds int, mean_log_loss double, pruned boolean")


def model_save_reload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline, save it under a name and an alias, reload by each, compare scores."""
    from pyspark.ml.classification import LogisticRegression
    from eventide.operators.features import fit_standardize
    rows = tumour_rows(spark, data_dir).na.drop()
    scaler = fit_standardize(rows, FEATURES)
    pipe = Pipeline(stages=[scaler, VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(labelCol="label")])
    model = pipe.fit(rows.withColumn("label", F.col("diagnosis").cast("double")))
    registry.save_model(model, spark, "tumour_logistic", ["tumour_candidate"])
    by_name = registry.load_pipeline(spark, "tumour_logistic")
    by_alias = registry.load_pipeline(spark, "tumour_candidate")

    def p1(m, tag):
        from pyspark.ml.functions import vector_to_array
        return m.transform(rows).select("sample_id", vector_to_array("probability")[1].alias(tag))

    joined = p1(model, "fitted").join(p1(by_name, "by_name"), "sample_id").join(
        p1(by_alias, "by_alias"), "sample_id")
    return joined.agg(F.count(F.lit(1)).alias("rows"),
                      F.max(F.abs(F.col("fitted") - F.col("by_name"))).alias("max_diff_by_name"),
                      F.max(F.abs(F.col("fitted") - F.col("by_alias"))).alias("max_diff_by_alias"))


def apply_model_fn(df: DataFrame, load_fn, cols, output: str = "prediction",
                   batch_size: int = 1024) -> DataFrame:
    """Apply a user's model to batches of rows; ``load_fn`` runs once per Python worker.

    ``load_fn()`` returns a callable from an (n, len(cols)) float array to n
    predictions. Built on ``predict_batch_udf``, which caches the loaded model
    in each worker and feeds it Arrow batches.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    def make():
        model = load_fn()

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(model(x.reshape(len(x), -1)), dtype=np.float64)
        return predict

    udf = predict_batch_udf(make, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(cols)]])
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])
    return df.withColumn(output, udf(values))


def _fixed_linear_model():
    """A user-style model: a fixed logistic score over the five tumour features."""
    weights = np.array([0.9, 0.05, 0.1, 0.002, 5.0])

    def score(x: np.ndarray) -> np.ndarray:
        z = np.nan_to_num(x) @ weights - 16.0
        return 1.0 / (1.0 + np.exp(-z))
    return score


def apply_model_fn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load(spark, data_dir, "tumour_features")
    return apply_model_fn(rows, _fixed_linear_model, list(FEATURES)).select("sample_id", "prediction")


# Single-feature diagnosis scores ------------------------------------------

def feature_roc_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the diagnosis with mean radius alone as the score."""
    from eventide.operators.metrics import roc_curve
    return roc_curve(tumour_rows(spark, data_dir), "diagnosis", "mean_radius")


def feature_roc_auc_grade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and grade of each feature used alone as a score, all features in one pass."""
    from eventide.operators.metrics import grade
    rows = tumour_rows(spark, data_dir)
    long = rows.select("diagnosis", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in FEATURES
    ])).alias("fs")).select("diagnosis", "fs.feature", "fs.score")
    auc = roc_auc(long, "diagnosis", "score", group="feature")
    return auc.select("feature", "auc", grade(F.col("auc")).alias("grade"))


# DuckDB statements over the tables registered as views under their own names.
_PAIRED = """
WITH t AS (SELECT f.*, l.diagnosis FROM tumour_features f JOIN tumour_labels l USING (sample_id))
"""

FEATURE_ROC_CURVE_SQL = _PAIRED + """
, c AS (SELECT mean_radius AS t, count(*) FILTER (WHERE diagnosis = 1) AS pos,
               count(*) FILTER (WHERE diagnosis <> 1) AS neg
        FROM t WHERE mean_radius IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c)
SELECT c.t AS threshold,
       CAST(sum(neg) OVER (ORDER BY c.t DESC) AS DOUBLE) / nullif(N, 0) AS fpr,
       CAST(sum(pos) OVER (ORDER BY c.t DESC) AS DOUBLE) / nullif(P, 0) AS tpr
FROM c, tot
"""

FEATURE_ROC_AUC_GRADE_SQL = _PAIRED + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS s, diagnosis FROM t WHERE {c} IS NOT NULL" for c in FEATURES
) + """), pairs AS (
  SELECT feature,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS n_pairs
  FROM long p JOIN long n USING (feature) WHERE p.diagnosis = 1 AND n.diagnosis <> 1
  GROUP BY feature)
SELECT feature, wins / n_pairs AS auc,
       CASE WHEN wins / n_pairs > 0.9 THEN 'good' WHEN wins / n_pairs > 0.8 THEN 'fair'
            WHEN wins / n_pairs > 0.7 THEN 'decent' WHEN wins / n_pairs > 0.6 THEN 'not great'
            ELSE 'poor' END AS grade
FROM pairs
"""
