from eventide.plans import tumour as plan
from tests.oracle import assert_same


def test_roc_curve_matches_sql(spark, sf_medium):
    assert_same(plan.feature_roc_curve_table(spark, sf_medium), sf_medium, plan.FEATURE_ROC_CURVE_SQL)


def test_auc_grade_matches_sql(spark, sf_medium):
    assert_same(plan.feature_roc_auc_grade_table(spark, sf_medium), sf_medium,
                plan.FEATURE_ROC_AUC_GRADE_SQL)
