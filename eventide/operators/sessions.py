"""Web-session analytics: conversion, products, return-buyer labels and session features.

Sessions are nested (``hits`` holding ``product``). Where a per-session value is
needed the arrays are reduced in place with higher-order functions, so rows are
not multiplied by an explode and regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.scalar import session_key

TRAIN_RANGE = ("20240801", "20250430")
EVAL_RANGE = ("20250501", "20250630")
PREDICT_RANGE = ("20250701", "20250801")

LABEL = "will_buy_on_return_visit"
CATEGORICAL = ("source", "medium", "channelgrouping", "devicecategory", "country")
NUMERIC = ("latest_ecommerce_progress", "bounces", "time_on_site", "pageviews")
GROUP_KEYS = ("fullvisitorid", "visitid", "bounces", "time_on_site", "pageviews",
              "source", "medium", "channelgrouping", "devicecategory", "country")


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, distinct visitors with a non-NULL ``transactions``, and their ratio."""
    buyer = F.when(F.col("totals.transactions").isNotNull(), F.col("fullvisitorid"))
    return (sessions
            .agg(F.count_distinct("fullvisitorid").alias("total_visitors"),
                 F.count_distinct(buyer).alias("total_purchasers"))
            .withColumn("conversion_rate",
                        F.try_divide(F.col("total_purchasers").cast("double"),
                                     F.col("total_visitors").cast("double"))))


def channel_revenue_credit(sessions: DataFrame) -> DataFrame:
    """Revenue by each visitor's first channel beside revenue by the channel of the buying visit.

    Rows equal in every column count once. They are told by a digest, so the nested hits aren't shuffled.
    """
    row = F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)
    revenue = F.coalesce("totals.transactionrevenue", F.lit(0))
    visits = sessions.select("fullvisitorid", "channelgrouping", "visitstarttime", "visitid", "visit_date",
                             revenue.alias("revenue"), row.alias("row")).dropDuplicates(["row"])
    first = F.min(F.struct("visitstarttime", "visitid", "visit_date", "channelgrouping"))["channelgrouping"]
    by_first = (visits.groupBy("fullvisitorid").agg(first.alias("channelgrouping"), F.sum("revenue").alias("revenue"))
                .groupBy("channelgrouping").agg(F.count(F.lit(1)).alias("visitors"), F.sum("revenue").alias("first")))
    by_visit = visits.groupBy("channelgrouping").agg(F.sum("revenue").alias("visit"))
    return by_visit.join(by_first, "channelgrouping", "left").select(
        "channelgrouping", F.coalesce("visitors", F.lit(0)).alias("visitors"),
        (F.coalesce("first", F.lit(0)) / 1_000_000).alias("first_channel_revenue"),
        (F.col("visit") / 1_000_000).alias("visit_channel_revenue"))


def product_hits(sessions: DataFrame) -> DataFrame:
    """One row per product of each hit; empty or NULL arrays give no row."""
    hits = sessions.select("fullvisitorid", "visitid", "visit_date",
                           F.explode("hits").alias("hit"))
    return hits.select(
        "fullvisitorid", "visitid", "visit_date",
        F.col("hit.hitnumber").alias("hitnumber"),
        F.col("hit.ecommerceaction.action_type").alias("action_type"),
        F.explode("hit.product").alias("p"),
    ).select("fullvisitorid", "visitid", "visit_date", "hitnumber", "action_type",
             "p.productsku", "p.v2productname", "p.v2productcategory",
             "p.productquantity", "p.localproductrevenue")


def top_products(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Units and revenue (millionths to currency, two places) per product, top ``k`` by revenue."""
    products = (sessions.select(F.explode("hits").alias("hit"))
                .select(F.explode("hit.product").alias("p")))
    totals = (products.groupBy(F.col("p.v2productname").alias("v2productname"),
                               F.col("p.v2productcategory").alias("v2productcategory"))
              .agg(F.sum("p.productquantity").alias("units_sold"),
                   F.round(F.sum("p.localproductrevenue") / F.lit(1_000_000), 2).alias("revenue")))
    return (totals.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("v2productname"),
                           F.asc_nulls_first("v2productcategory"))
            .limit(k))


def return_buyer_label(sessions: DataFrame) -> DataFrame:
    """1 for a visitor with a purchase (``transactions > 0``) on a return visit (NULL ``newvisits``)."""
    bought_later = (F.col("totals.transactions") > 0) & F.col("totals.newvisits").isNull()
    return (sessions.groupBy("fullvisitorid")
            .agg(F.max(F.when(bought_later, 1).otherwise(0)).cast("int").alias(LABEL)))


def return_buyer_counts(labels: DataFrame) -> DataFrame:
    return labels.groupBy(LABEL).agg(F.count_distinct("fullvisitorid").alias("total_visitors"))


def first_visits(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of first visits with ``visit_date`` in [start, end] as strings."""
    return sessions.where((F.col("totals.newvisits") == 1)
                          & F.col("visit_date").between(start, end))


def first_visit_features(sessions: DataFrame, start: str = TRAIN_RANGE[0],
                         end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Zero-filled bounces and time on site for first visits in range, with the visitor label."""
    rows = first_visits(sessions, start, end).select(
        "fullvisitorid", "visitid", "visit_date",
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeonsite"), F.lit(0)).alias("time_on_site"))
    return rows.join(return_buyer_label(sessions), "fullvisitorid", "inner").select(
        "fullvisitorid", "visitid", "visit_date", "bounces", "time_on_site", LABEL)


def session_rows(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """First-visit rows in range with at least one hit, reduced to the feature columns.

    The deepest ecommerce step is taken per row from the hits array in place.
    """
    progress = F.array_max(F.transform(
        "hits", lambda h: h["ecommerceaction"]["action_type"].try_cast("bigint")))
    return (first_visits(sessions, start, end)
            .where(F.size("hits") > 0)
            .select("fullvisitorid", "visitid",
                    F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
                    F.coalesce(F.col("totals.timeonsite"), F.lit(0)).alias("time_on_site"),
                    F.coalesce(F.col("totals.pageviews"), F.lit(0)).alias("pageviews"),
                    F.col("trafficsource.source").alias("source"),
                    F.col("trafficsource.medium").alias("medium"),
                    "channelgrouping",
                    F.col("device.devicecategory").alias("devicecategory"),
                    F.coalesce(F.col("geonetwork.country"), F.lit("")).alias("country"),
                    progress.alias("row_progress")))


def session_features(sessions: DataFrame, start: str = TRAIN_RANGE[0],
                     end: str = TRAIN_RANGE[1],
                     labels: DataFrame | None = None) -> DataFrame:
    """One row per distinct first-visit session group with its label and features."""
    grouped = (session_rows(sessions, start, end)
               .groupBy(*GROUP_KEYS)
               .agg(F.max("row_progress").alias("latest_ecommerce_progress")))
    labels = labels if labels is not None else return_buyer_label(sessions)
    return grouped.join(labels, "fullvisitorid", "inner").select(
        session_key(F.col("fullvisitorid"), F.col("visitid")).alias("unique_session_id"),
        "fullvisitorid", "visitid", LABEL, "latest_ecommerce_progress",
        "bounces", "time_on_site", "pageviews", *CATEGORICAL)


def session_date_splits(sessions: DataFrame,
                        ranges: Sequence[tuple[str, str, str]] = (
                            ("train",) + TRAIN_RANGE, ("eval",) + EVAL_RANGE,
                            ("predict",) + PREDICT_RANGE)) -> DataFrame:
    """Assign each distinct first-visit (visitor, visit, date) to the period containing its date."""
    split = None
    for name, start, end in ranges:
        cond = F.col("visit_date").between(start, end)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    return (sessions.where(F.col("totals.newvisits") == 1)
            .select("fullvisitorid", "visitid", "visit_date", split.alias("split"))
            .where(F.col("split").isNotNull())
            .distinct())
