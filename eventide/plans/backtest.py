"""How the churn model would have done month by month, on users who came after those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.metrics import binary_log_loss, roc_auc
from eventide.plans.churn import app_events, training_frame
from eventide.plans.churn_model import score_users, train_churn_model
from eventide.plans.retention import utc_day
from eventide.sources.sinks import write_table


def churn_backtest(rows: DataFrame) -> DataFrame:
    """Metrics per ``month_start`` of a model fitted on the users of all earlier months.

    Encodings are fitted anew for every month, so nothing of a later month enters a fit. Months whose earlier
    users are all churned or all retained are left out. There is one fit per month; the driver sees three counts
    for each.
    """
    months = {r["month_start"]: (r["n"], r["ones"]) for r in rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churned").alias("ones")).sort("month_start").collect()}
    scored, before, ones = [], 0, 0
    for month, (n, own_ones) in months.items():
        if 0 < ones < before:
            model = train_churn_model(rows.where(F.col("month_start") < F.lit(month)))
            scored.append(score_users(model, rows.where(F.col("month_start") == F.lit(month))).select(
                "month_start", F.lit(before).cast("long").alias("train_rows"), "churned", "probability"))
        before, ones = before + n, ones + own_ones
    if not scored:
        return rows.sparkSession.createDataFrame([], "month_start date, train_rows long, test_rows long, "
                                                     "churned_rows long, roc_auc double, log_loss double")
    together = scored[0]
    for part in scored[1:]:
        together = together.unionByName(part)
    together = write_table(together, "churn_backtest_scores")
    sums = together.groupBy("month_start", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("churned") == 1).alias("churned_rows"),
        F.avg(binary_log_loss(F.col("churned"), F.col("probability"))).alias("log_loss"))
    return sums.join(roc_auc(together, "churned", "probability", group="month_start"), "month_start").select(
        "month_start", "train_rows", "test_rows", "churned_rows", F.col("auc").alias("roc_auc"), "log_loss")


def churn_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the churn model on each month's new users after training on those of earlier months.

    Training rows are built once and stored by month, so each fit reads only the months it needs.
    """
    month = F.trunc(utc_day(F.col("user_first_engagement")), "month")
    rows = training_frame(app_events(spark, data_dir)).withColumn("month_start", month)
    return churn_backtest(write_table(rows, "churn_backtest_rows", ["month_start"]))
