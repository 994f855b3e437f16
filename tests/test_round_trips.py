from eventide.models import registry
from eventide.operators.features import fit_normalize
from eventide.sources.sinks import EXACT_CSV, read_if_written, write_csv


def test_csv_keeps_awkward_strings(spark, scratch_dir):
    # Made-up values that a plain CSV round trip would change.
    rows = [("", 1), (None, 2), ("  padded ", 3), ("two\nlines", 4), ('a "quote", and comma', 5)]
    write_csv(spark.createDataFrame(rows, "s string, n int"), scratch_dir + "/t", header=False, **EXACT_CSV)
    back = spark.read.schema("s string, n int").options(**EXACT_CSV).csv(scratch_dir + "/t")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_constant_column_normalises_to_zero(spark):
    df = spark.range(1000).selectExpr("123456.7D AS x")
    assert fit_normalize(df, ["x"]).transform(df).where("x != 0").count() == 0


def test_missing_table_is_none(spark, scratch_dir):
    assert read_if_written(spark, scratch_dir + "/nothing") is None
    assert isinstance(registry.aliases(spark), dict)
