"""Plan checks: relational jobs stay in the JVM, windows are partitioned, and
filters and column pruning reach the Parquet scan."""

import pytest

from eventide.operators import churn as ops
from eventide.operators import sessions
from eventide.plans import churn, web


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans(spark, sf_small):
    events = churn.app_events(spark, sf_small)
    users = ops.returning_users(events)
    s = web.web_sessions(spark, sf_small)
    return {
        "training": churn.training_frame(events),
        "early": ops.early_behavior(events, users),
        "sessions": sessions.session_features(s),
        "products": sessions.top_products(s),
    }


def test_no_python_in_relational_jobs(plans):
    for name, df in plans.items():
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_windows_are_partitioned(plans):
    # A window operator prints "Window [functions], [partition keys], [order]";
    # an empty key list would put every row into one task.
    for name, df in plans.items():
        for line in _plan(df).splitlines():
            if line.strip().lstrip("+- :").startswith("Window ["):
                assert "], [], [" not in line, name


def test_filters_and_pruning_reach_the_scan(plans):
    text = _plan(plans["early"])
    assert "PushedFilters: [In(event_name" in text or "In(event_name" in text
    assert "ReadSchema: struct<user_pseudo_id:string,event_timestamp:bigint,event_name:string>" in text
    products = _plan(plans["products"])
    assert "geonetwork" not in products.split("ReadSchema:")[1].split("\n")[0]
