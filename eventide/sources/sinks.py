"""Sinks: stored tables, CSV split exports and JSON-lines predictions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventide.session import workspace_path


def stored_table_path(spark: SparkSession, name: str) -> str:
    return workspace_path(spark, "tables", name)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in the working folder, replacing earlier contents.

    Returns the stored table read back, registered as a temporary view of the
    same name, so later steps read the stored rows and not the lineage that
    produced them.
    """
    spark = df.sparkSession
    path = stored_table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(stored_table_path(spark, name))


#: CSV settings under which nulls, empty strings, outer spaces, quotes and line breaks survive.
EXACT_CSV = {"nullValue": "\\N", "escape": '"', "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_csv(df: DataFrame, path: str, header: bool = True, **options: str) -> None:
    """Write a CSV folder (UTF-8, no byte-order mark), replacing earlier contents."""
    df.write.mode("overwrite").options(header=str(header).lower(), **options).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing earlier contents."""
    df.write.mode("overwrite").json(path)
