"""General relational helpers used by the jobs: projections, filters, joins,
grouped counts, the latest row per key, ordering and previews.

They are thin on purpose: each is one DataFrame expression that Catalyst
optimises with the rest of the plan (filters reach the scan, unused columns
are pruned, nested fields are read alone).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.churn import latest_attributes


def project_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select columns and struct fields under new names: {"country": "geo.country"}."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def project_except(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All columns but ``cols`` (``SELECT * EXCEPT``)."""
    return df.drop(*cols)


def filter_rows(df: DataFrame, cond: Column | str) -> DataFrame:
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose date string lies in [start, end], both ends included."""
    return df.where(F.col(col).between(start, end))


def unnest(df: DataFrame, array_col: str, alias: str = "item", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element; rows with an empty or NULL array vanish."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join keeping one copy of the key columns."""
    return left.join(right, list(keys), "inner")


def join_until(events: DataFrame, cutoffs: DataFrame, key: str, ts: str, cutoff: str) -> DataFrame:
    """Inner equi-join on ``key`` keeping event rows with ``ts <= cutoff`` (no lower bound)."""
    return events.join(cutoffs, key, "inner").where(F.col(ts) <= F.col(cutoff))


def join_left_chain(base: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Successive left outer joins of ``others`` onto ``base``."""
    out = base
    for other in others:
        out = out.join(other, key, "left")
    return out


def join_scalars(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one row (each side holds exactly one row)."""
    return a.crossJoin(F.broadcast(b.limit(1)))


def holdout_complement(df: DataFrame, sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys were not drawn into ``sample``."""
    return df.join(sample.select(*keys), list(keys), "left_anti")


def count_users_events(df: DataFrame, user: str, ts: str) -> DataFrame:
    """Exact distinct users and rows with a non-NULL timestamp."""
    return df.agg(F.count_distinct(user).alias("count_distinct_users"),
                  F.count(ts).alias("count_events"))


def first_last_touch(df: DataFrame, key: str, ts: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))


def conditional_counts(df: DataFrame, key: str, conds: Mapping[str, Column]) -> DataFrame:
    """One ``count_if`` per named condition in a single aggregation; NULL counts as false."""
    return df.groupBy(key).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name)
                                 for name, c in conds.items()])


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def mean_std(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation per column, one row per column."""
    r = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"{c}__m"),
                                           F.stddev_samp(c).alias(f"{c}__s"))]).first()
    return df.sparkSession.createDataFrame(
        [(c, r[f"{c}__m"], r[f"{c}__s"]) for c in cols], "feature string, mean double, std double")


def latest_per_key(df: DataFrame, key: str, ts: str, cols: Sequence[str],
                   tiebreak: str | None = None) -> DataFrame:
    """Columns of each key's latest row (greatest ts, then greatest tiebreak, then the
    smallest values), as one map-side-combinable aggregate rather than a window."""
    return latest_attributes(df, key, ts, [(c, c) for c in cols], tiebreak)


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by an ordering; Spark plans it as a per-partition top-k."""
    return df.orderBy(*by).limit(k)


def preview(df: DataFrame, order: Sequence[str], n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows by ``order``, returned in that order."""
    if not tail:
        return df.orderBy(*order).limit(n)
    reversed_rows = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return reversed_rows.orderBy(*order)
