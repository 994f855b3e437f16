import os

import pytest

from eventide.plans import inputs
from eventide.plans import web as plan
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (plan.conversion_rate_report, plan.CONVERSION_RATE_SQL),
    (plan.top_products_report, plan.TOP_PRODUCTS_SQL),
    (plan.return_buyer_label_table, plan.RETURN_BUYER_LABEL_SQL),
    (plan.return_buyer_counts_report, plan.RETURN_BUYER_COUNTS_SQL),
    (plan.first_visit_features_table, plan.FIRST_VISIT_FEATURES_SQL),
    (plan.session_features_table, plan.SESSION_FEATURES_SQL),
    (plan.session_date_splits_table, plan.SESSION_DATE_SPLITS_SQL),
    (plan.product_hits_table, plan.PRODUCT_HITS_SQL),
    (plan.channel_revenue_credit_report, plan.CHANNEL_REVENUE_CREDIT_SQL),
    (plan.session_funnel_report, plan.SESSION_FUNNEL_SQL),
    (inputs.request_latency_report, inputs.REQUEST_LATENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), folder, sql)
