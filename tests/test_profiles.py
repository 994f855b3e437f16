import pytest

from eventide.plans import profiles as plan
from tests.oracle import assert_same

CASES = [
    (plan.describe_features_table, plan.DESCRIBE_FEATURES_SQL),
    (plan.missing_profile_report, plan.MISSING_PROFILE_SQL),
    (plan.feature_skewness_report, plan.FEATURE_SKEWNESS_SQL),
    (plan.correlation_matrix_report, plan.CORRELATION_MATRIX_SQL),
    (plan.value_histogram_report, plan.VALUE_HISTOGRAM_SQL),
    (plan.box_stats_report, plan.BOX_STATS_SQL),
    (plan.kernel_density_report, plan.KERNEL_DENSITY_SQL),
    (plan.pair_density_report, plan.PAIR_DENSITY_SQL),
    (plan.wholesale_value_counts_report, plan.WHOLESALE_VALUE_COUNTS_SQL),
    (plan.penguin_species_distinct_report, plan.PENGUIN_SPECIES_DISTINCT_SQL),
    (plan.drop_missing_rows_table, plan.DROP_MISSING_ROWS_SQL),
    (plan.wholesale_label_recode_table, plan.WHOLESALE_LABEL_RECODE_SQL),
    (plan.tumour_training_rows_table, plan.TUMOUR_TRAINING_ROWS_SQL),
    (plan.penguin_label_index_table, plan.PENGUIN_LABEL_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), folder, sql)


def test_roles(spark, sf_small):
    rows = {r.column_name: r for r in plan.infer_feature_roles_report(spark, sf_small).collect()}
    assert rows["species"].role == "label"
    assert rows["penguin_id"].role == "key"
    assert rows["island"].role == "categorical"
    assert rows["body_mass_g"].role == "numeric" and rows["body_mass_g"].spark_type == "double"
    assert [r.position for r in rows.values()] == list(range(len(rows)))
