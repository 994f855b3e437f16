"""Exact quantiles as a distributed selection.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer. Here the values are instead cut into value-range buckets at
approximate quantiles, duplicates
collapse in a map-side count per (feature, bucket, value), bucket totals give
each bucket's rank offset, and only the buckets that hold a wanted rank are
ranked, each in its own window partition over distinct values. Both the number
of buckets and the values in one grow with the square root of the column, so
neither the cut points nor a task's rows become too many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUCKETS = 16
#: Values in a bucket for each bucket there is: 250 million values make 1,000 buckets of 250,000.
VALUES_PER_BUCKET_SQUARED = 256


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` to (feature, x double), dropping NULL and NaN values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("kv")).select("kv.feature", "kv.x")
    return stacked.where(F.col("x").isNotNull() & ~F.isnan("x"))


def value_counts_of(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Non-NULL, non-NaN values per column, in one aggregation."""
    row = df.agg(*[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.lit(1))).alias(c)
                   for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def bucket_count(n: int) -> int:
    """Buckets for ``n`` values, growing with the square root of ``n``."""
    return max(LEAST_BUCKETS, math.ceil(math.sqrt(n / VALUES_PER_BUCKET_SQUARED)))


def bucketed_values(df: DataFrame, cols: Sequence[str], counts: dict[str, int]) -> DataFrame:
    """(feature, x, bucket) rows; buckets are value ranges cut at approximate quantiles.

    Cut points come from one ``percentile_approx`` pass over the wide table;
    ``Bucketizer`` then finds each value's bucket by binary search, so the cost
    per value grows with the logarithm of the bucket count.
    """
    from pyspark.ml.feature import Bucketizer
    wanted = [c for c in cols if counts.get(c)]
    if not wanted:
        return df.sparkSession.createDataFrame([], "feature string, x double, bucket int")
    aggs = []
    for c in wanted:
        b = bucket_count(counts[c])
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [i / b for i in range(1, b)],
                                        10 * b).alias(c))
    row = df.agg(*aggs).first()
    splits = [[-math.inf, *sorted({float(v) for v in (row[c] or [])}), math.inf] for c in wanted]
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in wanted])
    bucketizer = Bucketizer(splitsArray=splits, inputCols=wanted,
                            outputCols=[f"{c}__bucket" for c in wanted], handleInvalid="keep")
    stacked = bucketizer.transform(wide).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"),
                 F.col(f"{c}__bucket").cast("int").alias("bucket")) for c in wanted
    ])).alias("kv")).select("kv.*")
    return stacked.where(F.col("x").isNotNull() & ~F.isnan("x"))


def value_at_ranks(df: DataFrame, cols: Sequence[str], ranks: dict[str, Sequence[int]],
                   counts: dict[str, int] | None = None) -> dict[str, dict[int, float]]:
    """Exact values at 0-based ranks of the sorted non-NULL values of each column."""
    counts = counts if counts is not None else value_counts_of(df, cols)
    counted = (bucketed_values(df, cols, counts)
               .groupBy("feature", "bucket", "x").agg(F.count(F.lit(1)).alias("n"))).persist()
    try:
        totals = counted.groupBy("feature", "bucket").agg(F.sum("n").alias("n")).collect()
        per_feature: dict[str, list[tuple[int, int]]] = {}
        for r in totals:
            per_feature.setdefault(r["feature"], []).append((r["bucket"], r["n"]))
        wanted = []
        for feature, items in per_feature.items():
            items.sort()
            offset = 0
            bounds = []
            for bucket, n in items:
                bounds.append((bucket, offset, offset + n))
                offset += n
            for rank in ranks.get(feature, []):
                for bucket, lo, hi in bounds:
                    if lo <= rank < hi:
                        wanted.append((feature, int(bucket), int(lo), int(rank)))
                        break
        if not wanted:
            return {c: {} for c in cols}
        # One row per wanted rank: bounded by the number of requested ranks.
        wanted_df = df.sparkSession.createDataFrame(
            wanted, "feature string, bucket int, offset long, rank long")
        keys = wanted_df.select("feature", "bucket", "offset").distinct()
        w = Window.partitionBy("feature", "bucket").orderBy("x")
        ranked = (counted.join(F.broadcast(keys), ["feature", "bucket"], "inner")
                  .withColumn("hi", F.sum("n").over(w) + F.col("offset"))
                  .withColumn("lo", F.col("hi") - F.col("n")))
        hits = (ranked.join(F.broadcast(wanted_df.drop("offset")), ["feature", "bucket"], "inner")
                .where((F.col("lo") <= F.col("rank")) & (F.col("rank") < F.col("hi")))
                .select("feature", "rank", "x").collect())
    finally:
        counted.unpersist()
    out: dict[str, dict[int, float]] = {c: {} for c in cols}
    for r in hits:
        out[r["feature"]][r["rank"]] = r["x"]
    return out


def interpolated_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                           counts: dict[str, int] | None = None) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation at position (n - 1) * q, per column."""
    counts = counts if counts is not None else value_counts_of(df, cols)
    ranks: dict[str, set[int]] = {}
    for c in cols:
        n = counts.get(c, 0)
        if n == 0:
            continue
        for q in probs:
            pos = (n - 1) * q
            ranks.setdefault(c, set()).update({math.floor(pos), min(math.floor(pos) + 1, n - 1)})
    found = value_at_ranks(df, cols, {c: sorted(r) for c, r in ranks.items()}, counts=counts)
    out: dict[str, list[float | None]] = {}
    for c in cols:
        n = counts.get(c, 0)
        if n == 0:
            out[c] = [None for _ in probs]
            continue
        res = []
        for q in probs:
            pos = (n - 1) * q
            lo = math.floor(pos)
            hi = min(lo + 1, n - 1)
            a, b = found[c][lo], found[c][hi]
            res.append(a + (b - a) * (pos - lo))
        out[c] = res
    return out
