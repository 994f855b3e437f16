"""Churn jobs over an app event export.

The feature build stores four tables (returning users, demographics, early
behaviour, training rows); the other jobs are reports over the same logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import churn
from eventide.sources.schemas import APP_EVENTS
from eventide.sources.sinks import write_table
from eventide.sources.tables import load

SAMPLE_SEED = 20240101


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app event export, read with its declared nested schema."""
    return load(spark, data_dir, "app_events", schema=APP_EVENTS)


def returning_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the returning-users table."""
    return write_table(churn.returning_users(app_events(spark, data_dir)), "returning_users")


def churn_breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_breakdown(churn.returning_users(app_events(spark, data_dir)))


def churn_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_rate(churn.returning_users(app_events(spark, data_dir)))


def user_demographics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the demographics table."""
    return write_table(churn.user_demographics(app_events(spark, data_dir)), "user_demographics")


def event_name_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.event_name_counts(app_events(spark, data_dir))


def early_behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the early-behaviour table."""
    events = app_events(spark, data_dir)
    users = churn.returning_users(events)
    return write_table(churn.early_behavior(events, users), "early_behavior")


def build_training_tables(events: DataFrame) -> dict[str, DataFrame]:
    """Store the three intermediate tables and the training table, each read from the last.

    Each stored table is read back before the next step, so the training table
    is built from stored rows and a rerun overwrites every table.
    """
    users = write_table(churn.returning_users(events), "returning_users")
    demographics = write_table(churn.user_demographics(events), "user_demographics")
    behaviour = write_table(churn.early_behavior(events, users), "early_behavior")
    training = write_table(churn.churn_training_set(users, demographics, behaviour),
                           "churn_training_set")
    return {"returning_users": users, "user_demographics": demographics,
            "early_behavior": behaviour, "churn_training_set": training}


def churn_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn feature build: four stored tables, returning the training table."""
    return build_training_tables(app_events(spark, data_dir))["churn_training_set"]


def training_frame(events: DataFrame) -> DataFrame:
    """The training rows as one lazy plan, without storing the intermediate tables."""
    users = churn.returning_users(events)
    return churn.churn_training_set(users, churn.user_demographics(events),
                                    churn.early_behavior(events, users))


def app_event_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.app_event_totals(app_events(spark, data_dir))


def julianday_mean_std_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the first-engagement day of year over training rows."""
    rows = training_frame(app_events(spark, data_dir))
    return rows.agg(F.lit("julianday").alias("feature"),
                    F.avg("julianday").alias("mean"),
                    F.stddev_samp("julianday").alias("std"))


def event_sample_percent_report(spark: SparkSession, data_dir: str,
                                fraction: float = 0.01) -> DataFrame:
    """A seeded one-percent Bernoulli row sample of the export, columns unchanged."""
    return app_events(spark, data_dir).sample(False, fraction, SAMPLE_SEED)


# DuckDB statements over the tables registered as views under their own names;
# each states what the job of the same name returns.
_USERS_CTE = """
WITH eng AS (
  SELECT user_pseudo_id, min(event_timestamp) AS f, max(event_timestamp) AS l
  FROM app_events WHERE event_name = 'user_engagement' GROUP BY user_pseudo_id
), users AS (
  SELECT user_pseudo_id, f AS user_first_engagement, l AS user_last_engagement,
         CAST(month(make_timestamp(f)) AS INTEGER) AS month,
         CAST(dayofyear(make_timestamp(f)) AS INTEGER) AS julianday,
         CAST(dayofweek(make_timestamp(f)) + 1 AS INTEGER) AS dayofweek,
         f + 86400000000 AS ts_24hr_after_first_engagement,
         CAST(CASE WHEN l < f + 86400000000 THEN 1 ELSE 0 END AS INTEGER) AS churned,
         CAST(CASE WHEN l <= f + 600000000 THEN 1 ELSE 0 END AS INTEGER) AS bounced
  FROM eng
), demo AS (
  SELECT user_pseudo_id, country, operating_system, language FROM (
    SELECT user_pseudo_id, geo.country AS country, device.operating_system AS operating_system,
           device.language AS language,
           row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp DESC,
             event_server_timestamp_offset DESC, geo.country ASC NULLS FIRST,
             device.operating_system ASC NULLS FIRST, device.language ASC NULLS FIRST) AS rn
    FROM app_events WHERE event_name = 'user_engagement') WHERE rn = 1
), early AS (
  SELECT u.user_pseudo_id,
    count(*) FILTER (WHERE e.event_name = 'user_engagement') AS cnt_user_engagement,
    count(*) FILTER (WHERE e.event_name = 'level_start_quickplay') AS cnt_level_start_quickplay,
    count(*) FILTER (WHERE e.event_name = 'level_end_quickplay') AS cnt_level_end_quickplay,
    count(*) FILTER (WHERE e.event_name = 'level_complete_quickplay') AS cnt_level_complete_quickplay,
    count(*) FILTER (WHERE e.event_name = 'level_reset_quickplay') AS cnt_level_reset_quickplay,
    count(*) FILTER (WHERE e.event_name = 'post_score') AS cnt_post_score,
    count(*) FILTER (WHERE e.event_name = 'spend_virtual_currency') AS cnt_spend_virtual_currency,
    count(*) FILTER (WHERE e.event_name = 'ad_reward') AS cnt_ad_reward,
    count(*) FILTER (WHERE e.event_name = 'challenge_a_friend') AS cnt_challenge_a_friend,
    count(*) FILTER (WHERE e.event_name = 'completed_5_levels') AS cnt_completed_5_levels,
    count(*) FILTER (WHERE e.event_name = 'use_extra_steps') AS cnt_use_extra_steps
  FROM users u LEFT JOIN app_events e
    ON e.user_pseudo_id = u.user_pseudo_id AND e.event_timestamp <= u.ts_24hr_after_first_engagement
  GROUP BY u.user_pseudo_id
), training AS (
  SELECT u.user_pseudo_id, d.country, d.operating_system, d.language,
    x.cnt_user_engagement, x.cnt_level_start_quickplay, x.cnt_level_end_quickplay,
    x.cnt_level_complete_quickplay, x.cnt_level_reset_quickplay, x.cnt_post_score,
    x.cnt_spend_virtual_currency, x.cnt_ad_reward, x.cnt_challenge_a_friend,
    x.cnt_completed_5_levels, x.cnt_use_extra_steps,
    u.user_first_engagement, u.month, u.julianday, u.dayofweek, u.churned
  FROM users u LEFT JOIN demo d USING (user_pseudo_id) LEFT JOIN early x USING (user_pseudo_id)
  WHERE u.bounced = 0
)
"""

RETURNING_USERS_SQL = _USERS_CTE + "SELECT * FROM users"
CHURN_BREAKDOWN_SQL = _USERS_CTE + (
    "SELECT bounced, churned, count(DISTINCT user_pseudo_id) AS count_users "
    "FROM users GROUP BY bounced, churned")
CHURN_RATE_SQL = _USERS_CTE + (
    "SELECT CAST(count(*) FILTER (WHERE bounced = 0 AND churned = 1) AS DOUBLE) "
    "/ nullif(count(*) FILTER (WHERE bounced = 0), 0) AS churn_rate FROM users")
USER_DEMOGRAPHICS_SQL = _USERS_CTE + "SELECT * FROM demo"
EARLY_BEHAVIOR_SQL = _USERS_CTE + "SELECT * FROM early"
CHURN_TRAINING_SET_SQL = _USERS_CTE + "SELECT * FROM training"
JULIANDAY_MEAN_STD_SQL = _USERS_CTE + (
    "SELECT 'julianday' AS feature, avg(julianday) AS mean, stddev_samp(julianday) AS std "
    "FROM training")
EVENT_NAME_COUNTS_SQL = (
    "SELECT event_name, count(*) AS event_count FROM app_events GROUP BY event_name "
    "ORDER BY event_count DESC, event_name")
APP_EVENT_TOTALS_SQL = (
    "SELECT count(DISTINCT user_pseudo_id) AS count_distinct_users, "
    "count(event_timestamp) AS count_events FROM app_events")
