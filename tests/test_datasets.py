"""The image set, the month-by-month churn test and the campaign ranking."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from eventide.plans import backtest, churn, images
from tests.conftest import data_root


def test_manifest_lines_are_used_or_listed(spark):
    # Made-up manifest lines with every fault.
    lines = ["TRAIN,a.png, Cat ", " a.png ,cat", "train , a.png,CAT", "b.png,dog", "b.png,cat", "TEST,c.png,x", "TRAIN,c.png,x",
             "DEV,d.png,x", ",x", "d.png,", "", "a,b,c,d", "gone.png,x", "e.png,x", "OTHER,e.png,y", ",f.png,x"]
    manifest = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    blobs = spark.createDataFrame([(f"{c}.png",) for c in "abcdef"], "uri string")
    judged = {r.line_no: (r.reason, r.uri, r.label, r.split) for r in images.judged_lines(manifest, blobs).collect()}
    reasons = [judged[i][0] for i in range(len(lines))]
    assert reasons == [None, None, None, "two labels", "two labels", "two splits", "two splits", "unknown split",
                       "no uri", "no label", "not two or three fields", "not two or three fields", "no such file", None,
                       "unknown split", "unknown split"]
    assert {judged[i][1:] for i in range(3)} == {("a.png", "cat", "TRAIN")}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_image_splits_keep_their_shares(spark, scale):
    folder = os.path.join(data_root(), scale)
    made = images.image_dataset_import_job(spark, folder)
    assert made.select("uri").distinct().count() == made.count() and made.where("split is null").count() == 0
    manifest = spark.read.parquet(f"{folder}/image_manifest.parquet").count()
    judged = spark.table("image_judged_lines")
    assert judged.count() == manifest
    assert spark.table("image_rejected_lines").count() + judged.where("reason is null").count() == manifest
    named = judged.where("reason is null and split is not null").select("uri", "split").distinct()
    assert named.join(made, ["uri", "split"]).count() == named.count()
    drawn = Counter(r.split for r in made.join(named, "uri", "left_anti").collect())
    m = sum(drawn.values())
    for split, share in (("TRAIN", 0.8), ("VALIDATION", 0.1), ("TEST", 0.1)):
        assert abs(drawn[split] - share * m) <= 4 * (share * (1 - share) * m) ** 0.5 + 1


def test_backtest_learns_from_earlier_months_only(spark, sf_medium):
    found = {r.month_start: r for r in backtest.churn_backtest_job(spark, sf_medium).collect()}
    rows = churn.training_frame(churn.app_events(spark, sf_medium)).select(
        F.to_date(F.timestamp_micros("user_first_engagement")).alias("day"), "churned").collect()
    months = sorted({r.day.replace(day=1) for r in rows})
    assert sorted(found) == months[1:] and all(isinstance(m, dt.date) for m in found)
    for month, r in found.items():
        assert r.train_rows == sum(x.day < month for x in rows)
        own = [x.churned for x in rows if x.day.replace(day=1) == month]
        assert (r.test_rows, r.churned_rows) == (len(own), sum(own))
    # Scores of a month stay the same when later months are taken away.
    stored = spark.table("churn_backtest_rows")
    cut = backtest.churn_backtest(stored.where(F.col("month_start") <= F.lit(months[1]))).collect()
    assert [(r.month_start, round(r.log_loss, 9)) for r in cut] == [(months[1], round(found[months[1]].log_loss, 9))]
