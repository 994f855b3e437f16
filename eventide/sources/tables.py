"""Table readers: whole tables, sharded exports and query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
    """Load a whole table in partitions.

    ``source`` is a catalog table or view name, a Parquet path, or a query
    starting with SELECT or WITH.
    """
    text = source.lstrip()
    if text[:6].upper() == "SELECT" or text[:4].upper() == "WITH":
        return spark.sql(source)
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source)


def load(spark: SparkSession, data_dir: str, name: str,
         schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_shards(spark: SparkSession, pattern: str, schema: StructType | None = None) -> DataFrame:
    """Read every Parquet table matching a glob such as ``.../events_*`` as one relation.

    The matched file name stays available through ``input_file_name()`` should a
    caller want to prune shards; Spark lists the files once on the driver.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(pattern)


def create_view(df: DataFrame, name: str, namespace: str | None = None) -> DataFrame:
    """Create the namespace if needed and create or replace a temporary view."""
    spark = df.sparkSession
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """CSV with a header row. Pass ``schema`` for production reads; without one the
    types are inferred, which costs an extra pass over the files."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
