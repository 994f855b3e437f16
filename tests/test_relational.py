from pyspark.sql import functions as F

from eventide.functions import (
    argmax_index, calendar_parts, cast_values, conditional, fill_missing, ratio_round,
    round_half_down, session_key, sigmoid,
)
from eventide.operators import relational as R


def test_latest_per_key_ties(spark):
    # Made-up events: two rows share the latest time; the later arrival wins.
    df = spark.createDataFrame([("u", 5, 1, "A"), ("u", 5, 9, "B"), ("u", 3, 20, "C"),
                                ("v", 1, 0, None), ("v", 1, 0, "Z")],
                               "k string, ts long, off long, c string")
    got = {r.k: r.c for r in R.latest_per_key(df, "k", "ts", ["c"], "off").collect()}
    assert got == {"u": "B", "v": None}


def test_joins_and_counts(spark):
    ev = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2)], "k string, ts long")
    cut = spark.createDataFrame([("a", 4), ("b", 2)], "k string, cutoff long")
    assert R.join_until(ev, cut, "k", "ts", "cutoff").count() == 2
    sample = ev.where("ts = 1")
    assert R.holdout_complement(ev, sample, ["k", "ts"]).count() == 2
    counts = R.conditional_counts(ev, "k", {"early": F.col("ts") < 3, "none": F.lit(None)})
    assert {r.k: (r.early, r.none) for r in counts.collect()} == {"a": (1, 0), "b": (1, 0)}
    tail = R.preview(ev, ["ts"], 2, tail=True).collect()
    assert [r.ts for r in tail] == [2, 5]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(0, "1", 23, None), (86_400_000_000 * 3, "x", 3, 4)],
                               "us long, s string, v long, n long")
    parts = calendar_parts(F.col("us"))
    rows = df.select(parts["month"], parts["julianday"], parts["dayofweek"],
                     cast_values(F.col("s"), "int").alias("i"),
                     session_key(F.lit("1"), F.col("v")).alias("key"),
                     ratio_round(F.col("v"), F.lit(0), 2).alias("r"),
                     round_half_down(sigmoid(F.lit(0.0))).alias("cls"),
                     argmax_index(F.array(F.lit(0.2), F.lit(0.4), F.lit(0.4))).alias("am"),
                     conditional([(F.col("v") > 10, "big")], "small").alias("size")).collect()
    assert tuple(rows[0][:3]) == (1, 1, 5)            # 1970-01-01 was a Thursday
    assert rows[0].i == 1 and rows[1].i is None
    assert rows[0].key == "1-23" and rows[0].r is None and rows[0].cls == 0 and rows[0].am == 1
    assert rows[0].size == "big" and rows[1].size == "small"
    filled = fill_missing(df, {"n": 0}).collect()
    assert filled[0].n == 0 and filled[1].n == 4


def test_csv_and_table_readers(spark, scratch_dir):
    import os
    from eventide.sources.tables import read_csv, read_table
    # Made-up rows written as CSV and read back with inferred and declared types.
    path = os.path.join(scratch_dir, "rows")
    spark.createDataFrame([(1, "a", 2.5), (2, "b", None)], "id int, s string, x double") \
        .write.option("header", "true").csv(path)
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["x"] == "double" and inferred.count() == 2
    declared = read_csv(spark, path, "id long, s string, x double")
    assert dict(declared.dtypes)["id"] == "bigint"
    assert read_table(spark, "SELECT 1 AS one").first().one == 1
