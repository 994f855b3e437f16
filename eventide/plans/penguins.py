"""Penguin species jobs: a random forest on mixed columns and its out-of-bag curve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import hash_unit, recode
from eventide.models import forest as RF
from eventide.models import trees as T
from eventide.operators.features import quantile_cuts
from eventide.plans.profiles import PENGUIN_MEASURES, index_labels
from eventide.sources.tables import load

SEED = 42
TEST_FRACTION = 0.3
CATEGORICAL = ("island", "sex")
FEATURES = CATEGORICAL + PENGUIN_MEASURES


def penguin_rows(spark: SparkSession, data_dir: str):
    """Labelled rows with codes for the string columns and a seeded 30% test draw."""
    raw = load(spark, data_dir, "penguins")
    labels = index_labels(raw, "species", "penguin_id").collect()
    classes = [r["species"] for r in sorted(labels, key=lambda r: r["label_index"])]
    rows = raw.where(F.col("species").isNotNull()).withColumn(
        "_label", recode(F.col("species"), {c: i for i, c in enumerate(classes)}, "int"))
    codes = {}
    for c in CATEGORICAL:
        values = sorted(r[0] for r in rows.select(c).distinct().collect() if r[0] is not None)
        codes[c] = values
        rows = rows.withColumn(c, recode(F.col(c), {v: i for i, v in enumerate(values)}, "double"))
    rows = rows.withColumn("split", F.when(hash_unit(SEED, F.col("penguin_id")) < TEST_FRACTION,
                                           "test").otherwise("train"))
    return rows, classes, codes


def _binned(rows: DataFrame, codes: dict):
    cuts = T.cuts_from_table(quantile_cuts(rows.where(F.col("split") == "train"),
                                           PENGUIN_MEASURES, 256))
    for c, values in codes.items():
        cuts[c] = [i + 0.5 for i in range(len(values) - 1)]
    role = F.when(F.col("split") == "train", T.ROLE_TRAIN).otherwise(T.ROLE_TEST)
    return T.with_bins(rows, FEATURES, cuts,
                       [F.col("penguin_id").cast("long").alias("_key"), role.alias("_role"),
                        F.col("_label").cast("double").alias("_y"), "species"]).persist()


def train_random_forest_table(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    rows, classes, codes = penguin_rows(spark, data_dir)
    binned = _binned(rows, codes)
    forest = RF.fit_forest(binned, len(FEATURES), len(classes), n_trees=n_trees, max_depth=8,
                           seed=SEED)
    compact = [t.compact(len(classes)) for t in forest]

    def score(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            bins = T._list_matrix(batch.column("_bins"), len(FEATURES), np.int64)
            total = np.zeros((n, len(classes)))
            for arrays in compact:
                total += arrays[4][T.route(bins, arrays)]
            probs = total / len(compact)
            best = np.argmax(probs, axis=1)
            yield pa.RecordBatch.from_pydict({
                "penguin_id": batch.column("_key"), "species": batch.column("species"),
                "predicted_species": pa.array([classes[i] for i in best], pa.string()),
                "probability": pa.array(probs[np.arange(n), best], pa.float64())})

    return binned.where(F.col("_role") == T.ROLE_TEST).mapInArrow(
        score, "penguin_id long, species string, predicted_species string, probability double")


def forest_oob_curve_table(spark: SparkSession, data_dir: str, n_trees: int = 300) -> DataFrame:
    rows, classes, codes = penguin_rows(spark, data_dir)
    binned = _binned(rows, codes)
    forest = RF.fit_forest(binned, len(FEATURES), len(classes), n_trees=n_trees, max_depth=8,
                           seed=SEED)
    return RF.oob_curve(binned, forest, len(FEATURES), len(classes), seed=SEED)
