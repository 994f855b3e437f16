"""Input adapters: request logs, image manifests and fuel-economy text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import hash_unit, hour_start
from eventide.sources.images import attach_blobs, parse_manifest
from eventide.sources.requests import parse_instances
from eventide.sources.schemas import SCORING_REQUESTS
from eventide.sources.sinks import write_table
from eventide.sources.tables import load
from eventide.sources.text import parse_fuel_lines

MONITOR_SEED = 7
MONITOR_RATE = 0.8


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scoring_requests", schema=SCORING_REQUESTS)


def request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instance of every logged request; bad requests are stored in a quarantine table."""
    rows, bad = parse_instances(scoring_requests(spark, data_dir))
    write_table(bad, "request_quarantine")
    return rows


def request_instances_parse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_instances(spark, data_dir)


def sample_requests(log: DataFrame, rate: float = MONITOR_RATE, seed: int = MONITOR_SEED,
                    key: str = "request_id") -> DataFrame:
    """Keep a share of requests by a seeded hash of the request id, stable on replay."""
    return log.where(hash_unit(seed, F.col(key)) < rate)


def sample_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_requests(scoring_requests(spark, data_dir)).select(
        "request_id", "endpoint", "received_at", "logged_at", "payload")


def image_manifest_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows with base64 file content; missing files are stored as a table."""
    manifest = parse_manifest(load(spark, data_dir, "image_manifest"))
    rows, missing = attach_blobs(manifest, load(spark, data_dir, "image_blobs"))
    write_table(missing, "image_missing_files")
    return rows


def fuel_rows(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Parsed fuel lines; lines that do not parse are stored in a quarantine table."""
    rows, bad = parse_fuel_lines(load(spark, data_dir, "fuel_lines"))
    if quarantine:
        write_table(bad, "fuel_quarantine")
    return rows


def fuel_lines_parse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_rows(spark, data_dir)


# DuckDB statements over the tables registered as views under their own names.
FUEL_LINES_PARSE_SQL = r"""
WITH t AS (
  SELECT line_no, string_split_regex(trim(split_part(line, chr(9), 1), ' '), ' +') AS f,
         trim(split_part(line, chr(9), 1), ' ') AS body
  FROM fuel_lines
), ok AS (
  SELECT * FROM t WHERE body <> '' AND len(f) = 8
    AND len(list_filter(f, lambda x: x = '?' OR regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 8
)
SELECT line_no,
  CASE WHEN f[1] = '?' THEN NULL ELSE CAST(f[1] AS DOUBLE) END AS mpg,
  CASE WHEN f[2] = '?' THEN NULL ELSE CAST(f[2] AS DOUBLE) END AS cylinders,
  CASE WHEN f[3] = '?' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS displacement,
  CASE WHEN f[4] = '?' THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS horsepower,
  CASE WHEN f[5] = '?' THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS weight,
  CASE WHEN f[6] = '?' THEN NULL ELSE CAST(f[6] AS DOUBLE) END AS acceleration,
  CASE WHEN f[7] = '?' THEN NULL ELSE CAST(f[7] AS DOUBLE) END AS model_year,
  CASE WHEN f[8] = '?' THEN NULL ELSE CAST(CAST(f[8] AS DOUBLE) AS BIGINT) END AS origin
FROM ok
"""

IMAGE_MANIFEST_LOAD_SQL = """
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM image_manifest),
m AS (SELECT line_no,
        CASE WHEN len(f) = 3 THEN f[1] END AS split,
        CASE WHEN len(f) = 3 THEN f[2] ELSE f[1] END AS uri,
        CASE WHEN len(f) = 3 THEN f[3] ELSE f[2] END AS label
      FROM p WHERE len(f) IN (2, 3) AND NOT (len(f) = 1))
SELECT m.line_no, m.split, m.uri, m.label, base64(b.content) AS content_b64
FROM m JOIN image_blobs b ON b.uri = m.uri
"""


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly quantiles of the logging delay per endpoint, and the share logged an hour late or more.

    A request counts once, by its copy logged first, in the hour it was received.
    """
    requests = load(spark, data_dir, "scoring_requests").groupBy("request_id").agg(
        F.min(F.struct("logged_at", "received_at", "endpoint")).alias("first")).select("first.*")
    delay = (F.unix_micros("logged_at") - F.unix_micros("received_at")) / 1e6
    return (requests.withColumn("delay", delay)
            .groupBy(hour_start("received_at").alias("hour_start"), "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"), F.percentile("delay", F.lit(0.5)).alias("p50_seconds"),
                 F.percentile("delay", F.lit(0.95)).alias("p95_seconds"),
                 F.avg((F.col("delay") >= 3600).cast("double")).alias("late_share")))


REQUEST_LATENCY_SQL = """
WITH first_copy AS (
  SELECT request_id, min(logged_at) AS logged_at, arg_min(received_at, logged_at) AS received_at,
         arg_min(endpoint, logged_at) AS endpoint
  FROM scoring_requests GROUP BY request_id
), delays AS (
  SELECT date_trunc('hour', received_at) AS hour_start, endpoint,
         (epoch_us(logged_at) - epoch_us(received_at)) / 1e6 AS delay FROM first_copy
)
SELECT hour_start, endpoint, count(*) AS requests, quantile_cont(delay, 0.5) AS p50_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, avg(CASE WHEN delay >= 3600 THEN 1.0 ELSE 0.0 END) AS late_share
FROM delays GROUP BY ALL
"""
