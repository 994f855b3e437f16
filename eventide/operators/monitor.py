"""Feature monitoring: binned distributions, skew and drift distances, alerts.

Distances: L-infinity between category shares (Breck et al. 2019) and base-2
Jensen-Shannon divergence for numbers binned on the training range (Lin 1991);
NULL is its own bin. Everything is computed from (window, feature, bin) counts,
which are small, so streams only need to keep those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_BIN = "__null__"


def category_bin(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit(NULL_BIN))


def range_bin(x: Column, lo: float, hi: float, bins: int = 10) -> Column:
    """Ten equal-width bins of the training range labelled '0'..'9', ends clipped."""
    xd = x.cast("double")
    width = (hi - lo) / bins if hi > lo else 1.0
    raw = F.floor((xd - F.lit(lo)) / F.lit(width)).cast("int")
    label = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("string")
    return F.when(xd.isNull() | F.isnan(xd), F.lit(NULL_BIN)).otherwise(label)


def binned_long(df: DataFrame, categorical: Sequence[str], numeric: dict[str, tuple[float, float]],
                keys: Sequence[str] = ()) -> DataFrame:
    """One (keys..., feature, bin) row per input row and monitored feature."""
    items = [F.struct(F.lit(c).alias("feature"), category_bin(F.col(c)).alias("bin"))
             for c in categorical]
    items += [F.struct(F.lit(c).alias("feature"), range_bin(F.col(c), lo, hi).alias("bin"))
              for c, (lo, hi) in numeric.items()]
    return df.select(*keys, F.explode(F.array(*items)).alias("fb")).select(*keys, "fb.feature", "fb.bin")


def counts(binned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return binned.groupBy(*keys, "feature", "bin").agg(F.count(F.lit(1)).alias("count"))


def shares(counted: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*keys, "feature")
    return counted.withColumn("share", F.col("count") / F.sum("count").over(w))


def distance_between(a: DataFrame, b: DataFrame, keys: Sequence[str],
                     numeric_features: Sequence[str]) -> DataFrame:
    """Per (keys, feature): L-infinity of shares for categories, JS divergence for numbers.

    ``a`` and ``b`` carry (keys..., feature, bin, share); bins missing on one
    side count as share 0 there.
    """
    j = (a.select(*keys, "feature", "bin", F.col("share").alias("p"))
         .join(b.select(*keys, "feature", "bin", F.col("share").alias("q")),
               [*keys, "feature", "bin"], "full"))
    p, q = F.coalesce("p", F.lit(0.0)), F.coalesce("q", F.lit(0.0))
    m = (p + q) / 2

    def term(x):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    is_num = F.col("feature").isin(list(numeric_features)) if numeric_features else F.lit(False)
    return (j.groupBy(*keys, "feature")
            .agg(F.max(F.abs(p - q)).alias("_linf"), F.sum(0.5 * (term(p) + term(q))).alias("_js"))
            .select(*keys, "feature",
                    F.when(is_num, F.least(F.greatest(F.col("_js"), F.lit(0.0)), F.lit(1.0)))
                    .otherwise(F.col("_linf")).alias("distance")))


def with_previous_window(df: DataFrame, window_col: str = "window_start") -> DataFrame:
    """Pairs (feature, window, previous window with data), one row per window after the first."""
    w = Window.partitionBy("feature").orderBy(window_col)
    return (df.select("feature", window_col).distinct()
            .withColumn("previous_window_start", F.lag(window_col).over(w))
            .where(F.col("previous_window_start").isNotNull()))


def drift(window_shares: DataFrame, numeric_features: Sequence[str]) -> DataFrame:
    """Distance of each window's distribution from the previous window with requests."""
    pairs = with_previous_window(window_shares)
    cur = pairs.join(window_shares, ["feature", "window_start"])
    prev = (pairs.join(window_shares.withColumnRenamed("window_start", "previous_window_start"),
                       ["feature", "previous_window_start"]))
    d = distance_between(cur.drop("count"), prev.drop("count"),
                         ["window_start", "previous_window_start"], numeric_features)
    return d.select("window_start", "previous_window_start", "feature", "distance")


def alerts(skew: DataFrame, drift_rows: DataFrame, threshold: float = 0.001) -> DataFrame:
    """One row per skew or drift distance strictly above the threshold."""
    s = skew.where(F.col("distance") > threshold).select(
        F.lit("skew").alias("check"), "feature", F.lit(None).cast("timestamp").alias("window_start"),
        "distance", F.lit(threshold).alias("threshold"))
    d = drift_rows.where(F.col("distance") > threshold).select(
        F.lit("drift").alias("check"), "feature", "window_start", "distance",
        F.lit(threshold).alias("threshold"))
    return s.unionByName(d)
