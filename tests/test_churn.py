import os

import pytest

from eventide.operators.churn import early_behavior, returning_users
from eventide.plans import churn as plan
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (plan.returning_users_table, plan.RETURNING_USERS_SQL),
    (plan.churn_breakdown_report, plan.CHURN_BREAKDOWN_SQL),
    (plan.churn_rate_report, plan.CHURN_RATE_SQL),
    (plan.user_demographics_table, plan.USER_DEMOGRAPHICS_SQL),
    (plan.early_behavior_table, plan.EARLY_BEHAVIOR_SQL),
    (plan.churn_training_table, plan.CHURN_TRAINING_SET_SQL),
    (plan.julianday_mean_std_report, plan.JULIANDAY_MEAN_STD_SQL),
    (plan.app_event_totals_report, plan.APP_EVENT_TOTALS_SQL),
    (plan.event_name_counts_report, plan.EVENT_NAME_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), folder, sql)


def test_sample_percent_bounds(spark, sf_medium):
    df = plan.event_sample_percent_report(spark, sf_medium)
    n = plan.app_events(spark, sf_medium).count()
    k = df.count()
    assert abs(k - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 0.002 * n
    assert df.schema == plan.app_events(spark, sf_medium).schema


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_early_behavior_of_users_dealt_to_many_tasks(spark, scale):
    events = plan.app_events(spark, os.path.join(data_root(), scale))
    users = returning_users(events)
    whole = early_behavior(events, users)
    dealt = early_behavior(events, users, rows_per_share=3)
    assert whole.exceptAll(dealt).count() == 0 and whole.count() == dealt.count()
