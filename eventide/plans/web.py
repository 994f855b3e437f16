"""Web-session reports and feature tables over a nested session export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sessions as ops
from eventide.sources.schemas import WEB_SESSIONS
from eventide.sources.tables import load


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session export, read with its declared nested schema."""
    return load(spark, data_dir, "web_sessions", schema=WEB_SESSIONS)


def conversion_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conversion_rate(web_sessions(spark, data_dir))


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products(web_sessions(spark, data_dir))


def return_buyer_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_buyer_label(web_sessions(spark, data_dir))


def return_buyer_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_buyer_counts(ops.return_buyer_label(web_sessions(spark, data_dir)))


def first_visit_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_visit_features(web_sessions(spark, data_dir))


def session_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.session_features(web_sessions(spark, data_dir))


def channel_revenue_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.channel_revenue_credit(web_sessions(spark, data_dir))


def session_date_splits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.session_date_splits(web_sessions(spark, data_dir))


def product_hits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_hits(web_sessions(spark, data_dir))


# DuckDB statements over the tables registered as views under their own names.
_LABEL_CTE = """
WITH label AS (
  SELECT fullvisitorid,
         CAST(max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL
                  THEN 1 ELSE 0 END) AS INTEGER) AS will_buy_on_return_visit
  FROM web_sessions GROUP BY fullvisitorid
)
"""

CONVERSION_RATE_SQL = """
SELECT count(DISTINCT fullvisitorid) AS total_visitors,
       count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullvisitorid END)
         AS total_purchasers,
       CAST(count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullvisitorid END)
         AS DOUBLE) / count(DISTINCT fullvisitorid) AS conversion_rate
FROM web_sessions
"""

TOP_PRODUCTS_SQL = """
WITH p AS (
  SELECT unnest(h.product) AS p FROM (SELECT unnest(hits) AS h FROM web_sessions)
)
SELECT p.v2productname AS v2productname, p.v2productcategory AS v2productcategory,
       sum(p.productquantity) AS units_sold,
       round(sum(p.localproductrevenue) / 1000000.0, 2) AS revenue
FROM p GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, v2productname ASC NULLS FIRST, v2productcategory ASC NULLS FIRST
LIMIT 5
"""

RETURN_BUYER_LABEL_SQL = _LABEL_CTE + "SELECT * FROM label"

RETURN_BUYER_COUNTS_SQL = _LABEL_CTE + (
    "SELECT will_buy_on_return_visit, count(DISTINCT fullvisitorid) AS total_visitors "
    "FROM label GROUP BY 1")

FIRST_VISIT_FEATURES_SQL = _LABEL_CTE + """
SELECT s.fullvisitorid, s.visitid, s.visit_date,
       coalesce(s.totals.bounces, 0) AS bounces, coalesce(s.totals.timeonsite, 0) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN label l USING (fullvisitorid)
WHERE s.totals.newvisits = 1 AND s.visit_date BETWEEN '20240801' AND '20250430'
"""

SESSION_FEATURES_SQL = _LABEL_CTE + """
, rows AS (
  SELECT fullvisitorid, visitid,
         coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeonsite, 0) AS time_on_site,
         coalesce(totals.pageviews, 0) AS pageviews, trafficsource.source AS source,
         trafficsource.medium AS medium, channelgrouping, device.devicecategory AS devicecategory,
         coalesce(geonetwork.country, '') AS country, hits
  FROM web_sessions
  WHERE totals.newvisits = 1 AND visit_date BETWEEN '20240801' AND '20250430' AND len(hits) > 0
), hits AS (
  SELECT r.*, TRY_CAST(h.ecommerceaction.action_type AS BIGINT) AS step
  FROM rows r, unnest(r.hits) AS t(h)
)
SELECT fullvisitorid || '-' || CAST(visitid AS VARCHAR) AS unique_session_id,
       fullvisitorid, visitid, l.will_buy_on_return_visit, max(step) AS latest_ecommerce_progress,
       bounces, time_on_site, pageviews, source, medium, channelgrouping, devicecategory, country
FROM hits JOIN label l USING (fullvisitorid)
GROUP BY fullvisitorid, visitid, bounces, time_on_site, pageviews, source, medium,
         channelgrouping, devicecategory, country, l.will_buy_on_return_visit
"""

SESSION_DATE_SPLITS_SQL = """
SELECT DISTINCT fullvisitorid, visitid, visit_date,
  CASE WHEN visit_date BETWEEN '20240801' AND '20250430' THEN 'train'
       WHEN visit_date BETWEEN '20250501' AND '20250630' THEN 'eval'
       WHEN visit_date BETWEEN '20250701' AND '20250801' THEN 'predict' END AS split
FROM web_sessions
WHERE totals.newvisits = 1 AND (visit_date BETWEEN '20240801' AND '20250430'
   OR visit_date BETWEEN '20250501' AND '20250630' OR visit_date BETWEEN '20250701' AND '20250801')
"""

PRODUCT_HITS_SQL = """
WITH h AS (SELECT fullvisitorid, visitid, visit_date, unnest(hits) AS hit FROM web_sessions),
p AS (SELECT fullvisitorid, visitid, visit_date, hit.hitnumber AS hitnumber,
             hit.ecommerceaction.action_type AS action_type, unnest(hit.product) AS p FROM h)
SELECT fullvisitorid, visitid, visit_date, hitnumber, action_type, p.productsku AS productsku,
       p.v2productname AS v2productname, p.v2productcategory AS v2productcategory,
       p.productquantity AS productquantity, p.localproductrevenue AS localproductrevenue
FROM p
"""


def session_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors who reach each ecommerce step (0 to 6) per month.

    A visitor's furthest step of a month counts for all steps below it too. Sessions without
    hits, and hits without a step, are passed over.
    """
    sessions = load(spark, data_dir, "web_sessions")
    steps = F.transform("hits", lambda hit: F.when(
        hit["ecommerceaction"]["action_type"].rlike("^[0-6]\\z"),
        hit["ecommerceaction"]["action_type"]).cast("int"))
    furthest = (sessions.select(F.substring("visit_date", 1, 6).alias("month"), "fullvisitorid",
                                F.array_max(steps).alias("furthest"))
                .where("furthest is not null").groupBy("month", "fullvisitorid").agg(F.max("furthest").alias("furthest")))
    reached = furthest.groupBy("month").agg(*[F.count_if(F.col("furthest") >= i).alias(f"s{i}") for i in range(7)])
    return reached.select("month", F.posexplode(F.array(*[f"s{i}" for i in range(7)])).alias("step", "visitors"))


SESSION_FUNNEL_SQL = """
WITH hit AS (
  SELECT substr(visit_date, 1, 6) AS month, fullvisitorid, unnest(hits).ecommerceaction.action_type AS step
  FROM web_sessions
), furthest AS (
  SELECT month, fullvisitorid, max(CAST(step AS INT)) AS furthest FROM hit
  WHERE step IN ('0', '1', '2', '3', '4', '5', '6') GROUP BY ALL
)
SELECT month, CAST(s.step AS INT) AS step, count(*) FILTER (furthest >= s.step) AS visitors
FROM furthest, range(7) AS s(step) GROUP BY ALL
"""

CHANNEL_REVENUE_CREDIT_SQL = """
WITH visits AS (SELECT DISTINCT * FROM web_sessions),
visitors AS (
  SELECT fullvisitorid, min(ROW(visitstarttime, visitid, visit_date, channelgrouping))[4] AS channelgrouping,
         sum(coalesce(totals.transactionrevenue, 0)) AS revenue
  FROM visits GROUP BY fullvisitorid
), by_first AS (
  SELECT channelgrouping, count(*) AS visitors, sum(revenue) AS revenue FROM visitors GROUP BY channelgrouping
), by_visit AS (
  SELECT channelgrouping, sum(coalesce(totals.transactionrevenue, 0)) AS revenue FROM visits GROUP BY channelgrouping
)
SELECT channelgrouping, coalesce(visitors, 0) AS visitors, coalesce(f.revenue, 0) / 1000000 AS first_channel_revenue,
       v.revenue / 1000000 AS visit_channel_revenue
FROM by_visit v LEFT JOIN by_first f USING (channelgrouping)
"""
