"""The landed request log and scoring with saved models."""

import datetime as dt
import os
from collections import Counter

import pytest

from eventide.models import catalog
from eventide.models.boosting import load_json
from eventide.plans import  retention
from eventide.plans.inputs import scoring_requests
from tests.conftest import data_root
from tests.oracle import assert_same


def rows(df):
    return Counter(map(tuple, df.collect()))


LANDED_SQL = """
SELECT request_id, arg_min(endpoint, logged_at) AS endpoint, arg_min(received_at, logged_at) AS received_at,
       arg_min(payload, logged_at) AS payload, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(*) AS copies
FROM scoring_requests GROUP BY request_id
"""


def test_a_changed_table_or_setting_is_another_model(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    calls = []

    def train(folder):
        calls.append(folder)
        return {"n": len(calls)}
    for rows_now, settings, again, expected in ((1, 1, False, 1), (1, 1, False, 1), (1, 2, False, 2), (2, 2, False, 3),
                                                (2, 2, False, 3), (2, 2, True, 4)):
        if rows_now != getattr(train, "rows", 0):
            spark.range(rows_now).write.mode("overwrite").parquet(path)
            train.rows = rows_now
        saved = catalog.saved_model(spark, "m", [path], {"s": settings}, train, again)
        assert saved.card == {"n": expected} == load_json(spark, f"{saved.folder}/card")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_matches_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(retention.retention_cohort_job(spark, folder), folder, retention.RETENTION_COHORT_SQL)


def test_daily_tables_hold_every_row_once_and_are_replaced(spark, scratch_dir):
    events = spark.createDataFrame([("u", "20240101", 1), ("u", "20240101", 1), ("v", "20240202", 2), ("w", None, 3)],
                                   "user_pseudo_id string, event_date string, event_timestamp long")
    for part, january in ((events, 2), (events.limit(1), 1)):
        retention.store_daily_tables(part, f"{scratch_dir}/daily")
        view = retention.daily_events(spark, f"{scratch_dir}/daily")
        assert rows(view) == rows(part) == rows(spark.table(retention.VIEW))
        assert retention.daily_events(spark, f"{scratch_dir}/daily", "events_202401*").count() == january
