import math

from pyspark.sql import functions as F

from eventide.operators.features import encoding_slots
from eventide.plans import inputs, prep
from tests.oracle import assert_same


def test_fuel_parse_matches_sql(spark, sf_medium):
    assert_same(inputs.fuel_lines_parse_table(spark, sf_medium), sf_medium,
                inputs.FUEL_LINES_PARSE_SQL)


def test_image_manifest_matches_sql(spark, sf_medium):
    assert_same(inputs.image_manifest_load_table(spark, sf_medium), sf_medium,
                inputs.IMAGE_MANIFEST_LOAD_SQL)


def test_split_sizes(spark, sf_medium):
    n = prep.load(spark, sf_medium, "forest_cover").count()
    counts = {r.split: r["count"] for r in
              prep.split_three_way_table(spark, sf_medium).groupBy("split").count().collect()}
    assert counts == {"train": int(0.8 * n), "validation": int(0.9 * n) - int(0.8 * n),
                      "test": n - int(0.9 * n)}


def test_split_independent_of_partitioning(spark, sf_medium):
    from eventide.operators.splits import split_three_way
    rows = prep.load(spark, sf_medium, "forest_cover").select("id")
    a = {r.id: r.split for r in split_three_way(rows.repartition(7), "id").collect()}
    b = {r.id: r.split for r in split_three_way(rows.coalesce(1), "id").collect()}
    assert a == b


def test_holdout_and_folds(spark, sf_medium):
    n = prep.tumour_rows(spark, sf_medium).count()
    split = prep.tumour_holdout_split_table(spark, sf_medium)
    assert split.where("split = 'test'").count() == math.ceil(0.3 * n)
    folds = prep.stratified_folds_table(spark, sf_medium)
    sizes = {}
    for r in folds.groupBy("diagnosis", "fold").count().collect():
        sizes.setdefault(r.diagnosis, []).append(r["count"])
    for values in sizes.values():
        assert max(values) - min(values) <= 1 and len(values) == 5


def test_batches(spark, sf_medium):
    df = prep.shuffle_batches_table(spark, sf_medium)
    n = df.count()
    assert df.select("batch_index", "position").distinct().count() == n
    last = math.ceil(n / 256) - 1
    assert df.where(F.col("batch_index") == last).count() == n - 256 * last


def test_fuel_tail(spark, sf_medium):
    df = prep.fuel_validation_tail_table(spark, sf_medium)
    n = df.count()
    c = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    m = round(0.8 * n)
    assert c["test"] == n - m and c["train"] == int(0.8 * m)
    top_train = df.where("split = 'train'").agg(F.max("line_no")).first()[0]
    low_val = df.where("split = 'validation'").agg(F.min("line_no")).first()[0]
    assert top_train < low_val


def test_standardize_and_scales(spark, sf_medium):
    rows = prep.standardize_columns_table(spark, sf_medium)
    stats = rows.agg(F.avg("weight"), F.stddev_samp("weight")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9
    assert_same(prep.normalize_columns_table(spark, sf_medium), sf_medium, prep.NORMALIZE_COLUMNS_SQL)
    assert_same(prep.scale_by_max_table(spark, sf_medium), sf_medium, prep.SCALE_BY_MAX_SQL)


def test_standardize_small_values(spark):
    from eventide.operators.features import fit_normalize, fit_standardize
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    assert fit_standardize(df, ["x"]).values["stds"] == [1.0]
    assert abs(fit_normalize(df, ["x"]).values["stds"][0] - 0.816496580927726) < 1e-12


def test_vocabulary(spark, sf_medium):
    assert_same(prep.session_category_vocabulary_table(spark, sf_medium), sf_medium,
                prep.SESSION_CATEGORY_VOCABULARY_SQL)
    vec = prep.assemble_session_vectors_table(spark, sf_medium)
    lengths = {r[0] for r in vec.select(F.size("features")).distinct().collect()}
    assert lengths == {29}


def test_quantile_bins(spark, sf_medium):
    import duckdb
    exact = prep.quantile_bins_table(spark, sf_medium)
    rows = {(r.feature, r.cut_index): r.cut for r in exact.collect()}
    path = f"{sf_medium}/forest_cover.parquet"
    con = duckdb.connect()
    vals = sorted(v[0] for v in con.execute(
        f"SELECT elevation FROM '{path}' WHERE slope IS NOT NULL AND hillshade_3pm IS NOT NULL").fetchall())
    n = len(vals)
    want = sorted({vals[math.ceil(k * n / 256) - 1] for k in range(1, 256)})
    got = [rows[("elevation", i)] for i in range(len(want))]
    assert got == want
    approx = prep.approx_quantile_bins_table(spark, sf_medium)
    assert approx.groupBy("feature").count().agg(F.max("count")).first()[0] <= 255


def test_churn_encoding(spark, sf_small):
    rows = prep.churn_feature_encoding_table(spark, sf_small).orderBy("slot_index").collect()
    assert rows[0].feature == "country"
    assert [r.slot_index for r in rows] == list(range(len(rows)))
    assert rows[-1].feature == "dayofweek" and rows[-1].value is None


def test_encoding_has_a_slot_for_each_of_many_values(spark):
    values = [None, "", "a", "\u00e9", "\uffff", "\U0001f600", *(f"v{i}" for i in range(20_000))]
    df = spark.createDataFrame([(v, 1, "x") for v in values * 2], "c string, n int, d string")
    got = encoding_slots(df, ["n", "c", "d"], ["c", "d"]).orderBy("slot_index").collect()
    in_order = [None, *sorted(values[1:], key=lambda v: v.encode())]
    assert [tuple(r) for r in got] == [
        (f, v, i) for i, (f, v) in enumerate([("n", None), *(("c", v) for v in in_order), ("d", "x")])]


def test_sample_requests_keeps_whole_requests(spark, sf_medium):
    from eventide.plans import inputs
    kept = inputs.sample_requests_table(spark, sf_medium)
    log = inputs.scoring_requests(spark, sf_medium)
    d = log.select("request_id").distinct().count()
    k = kept.select("request_id").distinct().count()
    assert abs(k - 0.8 * d) <= 4 * (0.16 * d) ** 0.5 + 1
    partial = (log.join(kept.select("request_id").distinct(), "request_id", "left_semi")
               .count())
    assert partial == kept.count()
