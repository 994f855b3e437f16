"""Daily event tables, the view over them, and how many users come back on later days."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.churn import app_events
from eventide.session import workspace_path
from eventide.sources.tables import create_view, read_shards

VIEW = "app_events_by_day"


def store_daily_tables(events: DataFrame, root: str) -> None:
    """Write one table ``events_<event_date>`` per date below ``root``, replacing all earlier ones.

    All dates are written in one pass. Rows are dealt by date and a hash of the user, so a busy day or device is
    written by many tasks, and a quiet day makes few files.
    """
    share = F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(8))
    dealt = events.withColumn("table", F.concat(F.lit("events_"), F.coalesce("event_date", F.lit("undated"))))
    dealt.repartition("table", share).write.mode("overwrite").partitionBy("table").parquet(root)


def daily_events(spark: SparkSession, root: str, pattern: str = "events_*") -> DataFrame:
    """All stored rows of the daily tables whose names match, through a view over them.

    A pattern such as ``events_202411*`` lists and reads only the tables of that month.
    """
    return create_view(read_shards(spark, f"{root}/table={pattern}"), VIEW)


def utc_day(micros: Column) -> Column:
    """UTC date of a time in microseconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / 86_400_000_000).cast("int"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each first day who are active on later days.

    Events are first cut down to one row per user and active day, so a device with a tenth of all events weighs
    no more than any other.
    """
    days = (events.where(F.col("event_name") == "user_engagement")
            .select("user_pseudo_id", utc_day(F.col("event_timestamp")).alias("day")).distinct())
    first_day = F.min("day").over(Window.partitionBy("user_pseudo_id"))
    active = (days.withColumn("cohort_date", first_day)
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user is active on day 0, which so has the size of the cohort.
    size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", size).select(
        "cohort_date", "day_number", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def retention_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events as daily tables and report retention from the view over all of them."""
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    root = workspace_path(spark, "daily", name)
    store_daily_tables(app_events(spark, data_dir), root)
    return retention_cohorts(daily_events(spark, root))


RETENTION_COHORT_SQL = """
WITH days AS (
  SELECT DISTINCT user_pseudo_id, CAST(make_timestamp(event_timestamp) AS DATE) AS day
  FROM app_events WHERE event_name = 'user_engagement'
), cohorts AS (SELECT user_pseudo_id, min(day) AS cohort_date FROM days GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM days JOIN cohorts USING (user_pseudo_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_number
"""
