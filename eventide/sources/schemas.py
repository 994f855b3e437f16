"""Declared schemas of the raw inputs.

Streams and exports are read with these instead of inferring, so a file with a
missing nested field still yields the same columns.
"""

from pyspark.sql import types as T

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
])

APP_EVENTS = T.StructType([
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("geo", T.StructType([
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("operating_system_version", T.StringType()),
        T.StructField("language", T.StringType()),
    ])),
])

PRODUCT = T.StructType([
    T.StructField("productsku", T.StringType()),
    T.StructField("v2productname", T.StringType()),
    T.StructField("v2productcategory", T.StringType()),
    T.StructField("productquantity", T.LongType()),
    T.StructField("productprice", T.LongType()),
    T.StructField("localproductrevenue", T.LongType()),
])

HIT = T.StructType([
    T.StructField("hitnumber", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("page", T.StructType([T.StructField("pagepath", T.StringType())])),
    T.StructField("ecommerceaction", T.StructType([
        T.StructField("action_type", T.StringType()),
        T.StructField("step", T.LongType()),
    ])),
    T.StructField("product", T.ArrayType(PRODUCT)),
])

WEB_SESSIONS = T.StructType([
    T.StructField("fullvisitorid", T.StringType()),
    T.StructField("visitid", T.LongType()),
    T.StructField("visitnumber", T.LongType()),
    T.StructField("visitstarttime", T.LongType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("channelgrouping", T.StringType()),
    T.StructField("totals", T.StructType([
        T.StructField(name, T.LongType()) for name in (
            "visits", "hits", "pageviews", "timeonsite", "bounces", "transactions",
            "transactionrevenue", "newvisits")
    ])),
    T.StructField("trafficsource", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("browser", T.StringType()),
        T.StructField("ismobile", T.BooleanType()),
        T.StructField("devicecategory", T.StringType()),
    ])),
    T.StructField("geonetwork", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("hits", T.ArrayType(HIT)),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
