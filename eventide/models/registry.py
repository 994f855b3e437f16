"""Saving models under a name and aliases, and loading them by either.

Models live in ``<workspace>/models/<name>``; the alias table is a small
Parquet table of (alias, name) rows in ``<workspace>/registry/aliases``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.session import workspace_path
from eventide.sources.sinks import read_if_written


def model_path(spark: SparkSession, name: str) -> str:
    return workspace_path(spark, "models", name)


def _alias_path(spark: SparkSession) -> str:
    return workspace_path(spark, "registry", "aliases")


def aliases(spark: SparkSession) -> dict[str, str]:
    stored = read_if_written(spark, _alias_path(spark))
    return {} if stored is None else {r["alias"]: r["name"] for r in stored.collect()}


def set_aliases(spark: SparkSession, name: str, names: Sequence[str]) -> None:
    table = aliases(spark)
    table.update({a: name for a in names})
    df = spark.createDataFrame(sorted(table.items()), "alias string, name string")
    df.coalesce(1).write.mode("overwrite").parquet(_alias_path(spark) + "_next")
    spark.read.parquet(_alias_path(spark) + "_next").write.mode("overwrite").parquet(
        _alias_path(spark))


def save_model(model, spark: SparkSession, name: str, alias_names: Sequence[str] = ()) -> str:
    """Save a ``pyspark.ml`` model (overwriting) and point the aliases at it."""
    path = model_path(spark, name)
    model.write().overwrite().save(path)
    if alias_names:
        set_aliases(spark, name, alias_names)
    return path


def resolve(spark: SparkSession, name_or_alias: str) -> str:
    return aliases(spark).get(name_or_alias, name_or_alias)


def load_pipeline(spark: SparkSession, name_or_alias: str) -> PipelineModel:
    return PipelineModel.load(model_path(spark, resolve(spark, name_or_alias)))


def alias_table(spark: SparkSession):
    return spark.read.parquet(_alias_path(spark)).orderBy(F.col("alias"))
