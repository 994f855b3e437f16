"""App churn analytics: engagement windows, labels, demographics and early behaviour.

Every operator is a per-user aggregate. They are written so that a user who
owns a large share of all rows (a test device, a bot) never lands whole in one
task: aggregates are min/max/count style and combine map-side before the
shuffle, and the one join against row-level events is an inner equi-join that
adaptive execution may split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.scalar import calendar_parts

ENGAGEMENT_EVENT = "user_engagement"
DAY_MICROS = 86_400_000_000
BOUNCE_MICROS = 600_000_000

# The eleven events counted during a user's first day, in the order of the
# training table's count columns.
EARLY_EVENTS = (
    "user_engagement",
    "level_start_quickplay",
    "level_end_quickplay",
    "level_complete_quickplay",
    "level_reset_quickplay",
    "post_score",
    "spend_virtual_currency",
    "ad_reward",
    "challenge_a_friend",
    "completed_5_levels",
    "use_extra_steps",
)

DEMOGRAPHIC_ATTRS = (
    ("country", "geo.country"),
    ("operating_system", "device.operating_system"),
    ("language", "device.language"),
)


def returning_users(events: DataFrame, engagement: str = ENGAGEMENT_EVENT,
                    churn_us: int = DAY_MICROS, bounce_us: int = BOUNCE_MICROS,
                    user: str = "user_pseudo_id", ts: str = "event_timestamp") -> DataFrame:
    """Per user with an engagement event: first and last engagement, calendar parts and labels.

    ``churned`` is 1 when the last engagement is strictly less than ``churn_us``
    after the first; ``bounced`` is 1 when it is at most ``bounce_us`` after it.
    """
    first = F.col("user_first_engagement")
    last = F.col("user_last_engagement")
    per_user = (events
                .where(F.col("event_name") == F.lit(engagement))
                .groupBy(F.col(user).alias("user_pseudo_id"))
                .agg(F.min(ts).alias("user_first_engagement"),
                     F.max(ts).alias("user_last_engagement")))
    parts = calendar_parts(first)
    return per_user.select(
        "user_pseudo_id", "user_first_engagement", "user_last_engagement",
        parts["month"].alias("month"),
        parts["julianday"].alias("julianday"),
        parts["dayofweek"].alias("dayofweek"),
        (first + F.lit(churn_us)).alias("ts_24hr_after_first_engagement"),
        F.when(last < first + F.lit(churn_us), 1).otherwise(0).cast("int").alias("churned"),
        F.when(last <= first + F.lit(bounce_us), 1).otherwise(0).cast("int").alias("bounced"),
    )


def churn_breakdown(users: DataFrame) -> DataFrame:
    """Users per (bounced, churned) pair that occurs."""
    return (users.groupBy("bounced", "churned")
            .agg(F.count_distinct("user_pseudo_id").alias("count_users")))


def churn_rate(users: DataFrame) -> DataFrame:
    """Share of churned users among users who did not bounce; NULL if none did not bounce."""
    not_bounced = F.col("bounced") == 0
    return users.agg(
        F.try_divide(F.count_if(not_bounced & (F.col("churned") == 1)).cast("double"),
                     F.count_if(not_bounced).cast("double")).alias("churn_rate"))


def latest_attributes(events: DataFrame, key: str, ts: str, attrs: Sequence[tuple[str, str]],
                      tiebreak: str | None = None) -> DataFrame:
    """Attributes of each key's latest row: greatest ``ts``, then greatest ``tiebreak``,
    then the smallest attribute tuple in binary order with NULL first.

    Written as one ``min`` over a struct whose leading fields are the negated
    times, so Spark combines it map-side like any other aggregate instead of
    sorting every row of a key inside one window partition.
    """
    order: list[Column] = [(-F.col(ts)).alias("neg_ts")]
    if tiebreak:
        order.append((-F.col(tiebreak)).alias("neg_tiebreak"))
    fields = order + [F.col(path).alias(name) for name, path in attrs]
    best = F.min(F.struct(*fields)).alias("best")
    return (events.groupBy(F.col(key).alias(key)).agg(best)
            .select(key, *[F.col(f"best.{name}").alias(name) for name, _ in attrs]))


def user_demographics(events: DataFrame, engagement: str = ENGAGEMENT_EVENT,
                      attrs: Sequence[tuple[str, str]] = DEMOGRAPHIC_ATTRS) -> DataFrame:
    """Country, operating system and language of each user's latest engagement event."""
    engaged = events.where(F.col("event_name") == F.lit(engagement))
    return latest_attributes(engaged, "user_pseudo_id", "event_timestamp", attrs,
                             tiebreak="event_server_timestamp_offset")


def count_columns(names: Sequence[str]) -> list[str]:
    return [f"cnt_{name}" for name in names]


ROWS_PER_SHARE = 1_000_000
HEAVY_USERS = 10_000


def _heavy_users(named: DataFrame, rows_per_share: int) -> DataFrame:
    """``shares`` of the largest users by event count, for those above one share.

    At most HEAVY_USERS rows, so the table can be broadcast at any size of the export. A user
    who isn't among them holds less than 1 / HEAVY_USERS of all events, which one task can take.
    """
    return (named.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > rows_per_share)
            .orderBy(F.desc("n"), "user_pseudo_id").limit(HEAVY_USERS)
            .select("user_pseudo_id", F.ceil(F.col("n") / rows_per_share).cast("int").alias("shares")))


def early_behavior(events: DataFrame, users: DataFrame, names: Sequence[str] = EARLY_EVENTS,
                   rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Per user, counts of each listed event with a timestamp up to and including the cutoff.

    The cutoff is ``ts_24hr_after_first_engagement`` of ``users``; events before
    the first engagement count too. Only the listed names are shuffled. The events of
    a user with more than ``rows_per_share`` of them are dealt to as many tasks as that
    takes, each with a copy of the user's cutoff, so a device that holds much of the
    export is spread; the counts of the shares are added up. Users without a counted
    event get zeros.
    """
    named = (events.where(F.col("event_name").isin(list(names)))
             .select("user_pseudo_id", "event_name", "event_timestamp"))
    heavy = F.broadcast(_heavy_users(named, rows_per_share))
    shares = F.coalesce("shares", F.lit(1))
    cutoffs = users.join(heavy, "user_pseudo_id", "left").select(
        "user_pseudo_id", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"),
        F.col("ts_24hr_after_first_engagement").alias("cutoff"))
    dealt = named.join(heavy, "user_pseudo_id", "left").withColumn(
        "share", F.pmod(F.xxhash64("event_timestamp", "event_name"), shares).cast("int")).drop("shares")
    taken = (dealt.join(cutoffs, ["user_pseudo_id", "share"], "inner")
             .where(F.col("event_timestamp") <= F.col("cutoff")))
    counts = taken.groupBy("user_pseudo_id").agg(*[
        F.count_if(F.col("event_name") == F.lit(name)).alias(col)
        for name, col in zip(names, count_columns(names))])
    return (users.select("user_pseudo_id").join(counts, "user_pseudo_id", "left")
            .select("user_pseudo_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in count_columns(names)]))


def churn_training_set(users: DataFrame, demographics: DataFrame, behaviour: DataFrame,
                       names: Sequence[str] = EARLY_EVENTS) -> DataFrame:
    """One labelled row per non-bounced user: demographics, zero-filled counts,
    first engagement, its calendar parts and the churn label."""
    counts = count_columns(names)
    base = users.where(F.col("bounced") == 0)
    joined = (base.join(demographics, "user_pseudo_id", "left")
              .join(behaviour, "user_pseudo_id", "left"))
    return joined.select(
        "user_pseudo_id", "country", "operating_system", "language",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "user_first_engagement", "month", "julianday", "dayofweek", "churned")


def app_event_totals(events: DataFrame) -> DataFrame:
    """Exact distinct users and the number of rows with a timestamp."""
    return events.agg(F.count_distinct("user_pseudo_id").alias("count_distinct_users"),
                      F.count("event_timestamp").alias("count_events"))


def event_name_counts(events: DataFrame) -> DataFrame:
    """Rows per event name, largest first."""
    return (events.groupBy("event_name").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("event_count"), "event_name"))
