"""Splits and fitted feature preparations of the training tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import recode
from eventide.operators import features as feat
from eventide.operators import splits
from eventide.operators.sessions import CATEGORICAL, NUMERIC, TRAIN_RANGE, session_features
from eventide.plans import churn as churn_plan
from eventide.plans.inputs import fuel_rows
from eventide.plans.profiles import HOUSING_FEATURES, TERRAIN, drop_missing, tumour_rows
from eventide.plans.web import SESSION_FEATURES_SQL, web_sessions
from eventide.session import workspace_path
from eventide.sources.sinks import write_csv, write_table
from eventide.sources.tables import load

SEED = 42
# Fuel origin codes and their names.
ORIGIN_NAMES = {1: "USA", 2: "Europe", 3: "Japan"}
FUEL_FEATURES = ("cylinders", "displacement", "horsepower", "weight", "acceleration",
                 "model_year", "origin_europe", "origin_japan", "origin_usa")
TUMOUR_TEST_FRACTION = 0.3


# Forest cover -------------------------------------------------------------

def split_three_way_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load(spark, data_dir, "forest_cover").select("id")
    return splits.split_three_way(rows, "id", (0.8, 0.9), SEED).select("id", "split")


def forest_split(df: DataFrame) -> DataFrame:
    return splits.split_random(df, "id", 0.8, SEED)


def forest_random_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_split(load(spark, data_dir, "forest_cover").select("id")).select("id", "split")


def forest_split_sizes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = drop_missing(load(spark, data_dir, "forest_cover"))
    return (forest_split(clean).groupBy("split", "cover_type")
            .agg(F.count(F.lit(1)).alias("rows")))


def quantile_bins_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.quantile_cuts(drop_missing(load(spark, data_dir, "forest_cover")), TERRAIN, 256)


def approx_quantile_bins_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_quantile_cuts(drop_missing(load(spark, data_dir, "forest_cover")),
                                     TERRAIN, 256)


# Tumours ------------------------------------------------------------------

def tumour_split(rows: DataFrame) -> DataFrame:
    return splits.split_holdout(rows, "sample_id", TUMOUR_TEST_FRACTION, SEED, "ceil_test")


def tumour_holdout_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumour_split(tumour_rows(spark, data_dir)).select("sample_id", "split")


def stratified_folds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tumour_rows(spark, data_dir).select("sample_id", "diagnosis")
    return splits.stratified_folds(rows, "sample_id", "diagnosis", 5, SEED).select(
        "sample_id", "diagnosis", "fold")


def export_splits(split_rows: DataFrame, features: list[str], label: str, folder: str) -> DataFrame:
    """Write features and labels CSV folders per split and a headerless test scoring file.

    Returns what was written, counted from the written files.
    """
    spark = split_rows.sparkSession
    out = []
    for split in [r[0] for r in split_rows.select("split").distinct().collect()]:
        part = split_rows.where(F.col("split") == split)
        for name, cols in (("features", features), ("labels", [label])):
            path = os.path.join(folder, split, name)
            write_csv(part.select(*cols), path, header=True)
            n = spark.read.option("header", "true").csv(path).count()
            out.append((split, name, n, True))
        if split == "test":
            path = os.path.join(folder, "scoring")
            write_csv(part.select(*features), path, header=False)
            out.append(("test", "scoring", spark.read.csv(path).count(), False))
    return spark.createDataFrame(out, "split string, file string, row_count bigint, has_header boolean")


def training_splits_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventide.plans.profiles import TUMOUR_FEATURES
    rows = tumour_split(tumour_rows(spark, data_dir))
    return export_splits(rows, list(TUMOUR_FEATURES), "diagnosis",
                         workspace_path(spark, "exports", "tumour_splits"))


# Fuel economy -------------------------------------------------------------

def fuel_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fuel rows without a NULL field."""
    return fuel_rows(spark, data_dir).na.drop("any")


def origin_one_hot(rows: DataFrame) -> DataFrame:
    """Origin name and one 0/1 column per origin, names sorted, none dropped."""
    named = rows.withColumn("origin_name", recode(F.col("origin"), ORIGIN_NAMES, "string"))
    names = sorted(ORIGIN_NAMES.values())
    return feat.one_hot("origin_name", names, "origin_", {n: n.lower() for n in names}).transform(named)


def fuel_origin_one_hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_one_hot(fuel_clean(spark, data_dir)).select(
        "line_no", "origin_name", "origin_europe", "origin_japan", "origin_usa")


def fuel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fuel rows with origin dummies: line_no, nine features and mpg."""
    return origin_one_hot(fuel_clean(spark, data_dir)).select("line_no", *FUEL_FEATURES, "mpg")


def standardize_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel features standardised with sample statistics; the statistics are stored."""
    rows = fuel_features(spark, data_dir)
    model = feat.fit_standardize(rows, FUEL_FEATURES)
    model.write().overwrite().save(workspace_path(spark, "models", "fuel_standardize"))
    return model.transform(rows).select("line_no", *FUEL_FEATURES, "mpg")


def fuel_split(rows: DataFrame) -> DataFrame:
    """round(0.8 n) seeded training rows, whose last 20% by line_no validate; the rest test."""
    held = splits.split_holdout(rows, "line_no", 0.2, SEED, "round_train")
    return splits.split_validation_tail(held, "line_no", 0.2)


def fuel_validation_tail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_split(fuel_clean(spark, data_dir).select("line_no")).select("line_no", "split")


# Housing ------------------------------------------------------------------

def normalize_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load(spark, data_dir, "housing")
    model = feat.fit_normalize(rows, HOUSING_FEATURES)
    return model.transform(rows).select("house_id", *HOUSING_FEATURES, "target")


def scale_by_max_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features over their column maxima; the maxima are stored for later rows."""
    rows = load(spark, data_dir, "housing")
    model = feat.fit_max_scale(rows, HOUSING_FEATURES)
    model.write().overwrite().save(workspace_path(spark, "models", "housing_max_scale"))
    return model.transform(rows).select("house_id", *HOUSING_FEATURES, "target")


def shuffle_batches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load(spark, data_dir, "housing").select("house_id")
    return splits.shuffle_batches(rows, "house_id", 256, SEED).select(
        "house_id", "batch_index", "position")


# Web sessions -------------------------------------------------------------

def training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_features(web_sessions(spark, data_dir), *TRAIN_RANGE)


def session_category_vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.top_k_vocabulary(training_sessions(spark, data_dir), CATEGORICAL, 5)


def session_vector_models(rows: DataFrame):
    """Fitted normaliser, vocabulary and assembler of the session vectors."""
    norm = feat.fit_normalize(rows, NUMERIC)
    vocab = feat.vocabulary_model(feat.top_k_vocabulary(rows, CATEGORICAL, 5), CATEGORICAL)
    assembler = feat.array_assembler(NUMERIC, CATEGORICAL, 5)
    return [norm, vocab, assembler]


def apply_stages(df: DataFrame, stages) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def assemble_session_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_sessions(spark, data_dir)
    raw = rows.select(*[F.col(c).alias(f"raw_{c}") for c in ("bounces", "time_on_site",
                                                              "pageviews")], "*")
    out = apply_stages(raw, session_vector_models(rows))
    return out.select("fullvisitorid", "visitid", F.col("raw_bounces").alias("bounces"),
                      F.col("raw_time_on_site").alias("time_on_site"),
                      F.col("raw_pageviews").alias("pageviews"), *CATEGORICAL, "features",
                      "will_buy_on_return_visit")


# Churn --------------------------------------------------------------------

CHURN_CATEGORICAL = ("country", "operating_system", "language")


def churn_feature_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots of the churn training table's inputs, identifier and label left out."""
    training = churn_plan.training_frame(churn_plan.app_events(spark, data_dir))
    inputs = [c for c in training.columns if c not in ("user_pseudo_id", "churned")]
    return feat.encoding_slots(training, inputs, CHURN_CATEGORICAL)


# DuckDB statements over the tables registered as views under their own names.
NORMALIZE_COLUMNS_SQL = "SELECT house_id, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / greatest(sqrt(var_pop({c}) OVER ()), 1e-7) AS {c}"
    for c in HOUSING_FEATURES) + ", target FROM housing"

SCALE_BY_MAX_SQL = "SELECT house_id, " + ", ".join(
    f"CAST({c} AS DOUBLE) / nullif(max({c}) OVER (), 0) AS {c}" for c in HOUSING_FEATURES) + \
    ", target FROM housing"

SESSION_CATEGORY_VOCABULARY_SQL = """
WITH sf AS (""" + SESSION_FEATURES_SQL + """),
kv AS (SELECT 'source' AS feature, source AS value FROM sf
       UNION ALL SELECT 'medium', medium FROM sf
       UNION ALL SELECT 'channelgrouping', channelgrouping FROM sf
       UNION ALL SELECT 'devicecategory', devicecategory FROM sf
       UNION ALL SELECT 'country', country FROM sf),
c AS (SELECT feature, value, count(*) AS count FROM kv WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value, CAST(slot AS INTEGER) AS slot, count FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) AS slot FROM c)
WHERE slot <= 4
"""
