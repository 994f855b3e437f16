"""Repeatable splits, folds and mini-batches.

Row order never decides membership. Every row gets a seeded hash draw of its
key (:func:`eventide.functions.scalar.hash_unit`); exact-size cuts need a global
rank of those draws, computed without a single-partition window: rows are cut
into buckets that are monotone in the ordering, bucket sizes (a small table)
give each bucket's rank offset, and ``row_number`` runs per bucket. Per-class
ranks use (class, bucket) partitions, so a large class is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.scalar import hash_unit

ROWS_PER_BUCKET = 1_000_000


def _bucket_count(n: int) -> int:
    return max(1, math.ceil(n / ROWS_PER_BUCKET))


def ranked(df: DataFrame, order: Sequence[Column], bucket: Column,
           group: str | None = None, name: str = "_rank") -> DataFrame:
    """Add a 0-based global rank by ``order`` (within ``group`` if given).

    ``bucket`` must be non-decreasing in ``order``; offsets per bucket come from
    one aggregation whose size is groups times buckets.
    """
    keys = ([group] if group else []) + ["_bucket"]
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    part = Window.partitionBy(*([group] if group else [])).orderBy("_bucket")
    offsets = sizes.select(*keys, (F.sum("_n").over(part) - F.col("_n")).alias("_offset"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (with_bucket.join(F.broadcast(offsets), keys, "inner")
            .withColumn(name, F.row_number().over(w) - 1 + F.col("_offset"))
            .drop("_bucket", "_offset"))


def hash_ranked(df: DataFrame, key: str, seed: int | str, group: str | None = None,
                name: str = "_rank", n: int | None = None) -> DataFrame:
    """Global rank by seeded hash draw of ``key`` (ties by key)."""
    n = df.count() if n is None else n
    u = hash_unit(seed, F.col(key))
    buckets = _bucket_count(n)
    with_u = df.withColumn("_u", u)
    out = ranked(with_u, [F.col("_u"), F.col(key)],
                 F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"),
                 group=group, name=name)
    return out.drop("_u")


def value_ranked(df: DataFrame, col: str, name: str = "_rank", n: int | None = None) -> DataFrame:
    """Global rank by the value of ``col`` (unique values assumed for exactness)."""
    n = df.count() if n is None else n
    buckets = _bucket_count(n)
    if buckets == 1:
        return ranked(df, [F.col(col)], F.lit(0), name=name)
    cuts = sorted(set(df.agg(F.percentile_approx(
        col, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col(col)))
    return ranked(df, [F.col(col)], bucket, name=name)


def split_three_way(df: DataFrame, key: str, cuts: tuple[float, float] = (0.8, 0.9),
                    seed: int = 42, names=("train", "validation", "test")) -> DataFrame:
    """Shuffle by seeded hash and cut at int(c1 n) and int(c2 n)."""
    n = df.count()
    a, b = int(cuts[0] * n), int(cuts[1] * n)
    r = F.col("_rank")
    return (hash_ranked(df, key, seed, n=n)
            .withColumn("split", F.when(r < a, names[0]).when(r < b, names[1]).otherwise(names[2]))
            .drop("_rank"))


def split_holdout(df: DataFrame, key: str, test_fraction: float, seed: int = 42,
                  rule: str = "ceil_test") -> DataFrame:
    """Seeded split of exact size.

    ``rule='ceil_test'`` gives ceil(f n) test rows; ``rule='round_train'`` gives
    round(f' n) training rows for f' = 1 - f (half to even, as pandas sampling).
    """
    n = df.count()
    if rule == "ceil_test":
        n_test = math.ceil(round(test_fraction * n, 9))
    else:
        n_test = n - round((1 - test_fraction) * n)
    return (hash_ranked(df, key, seed, n=n)
            .withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train"))
            .drop("_rank"))


def split_random(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 42,
                 names=("train", "eval")) -> DataFrame:
    """Independent per-row draw: ``train`` with probability ``train_fraction``."""
    return df.withColumn("split", F.when(hash_unit(seed, F.col(key)) < train_fraction, names[0])
                         .otherwise(names[1]))


def split_validation_tail(df: DataFrame, order: str, fraction: float = 0.2,
                          split_col: str = "split", train: str = "train",
                          validation: str = "validation") -> DataFrame:
    """Among ``train`` rows ordered by ``order``, the last ``fraction`` become validation."""
    is_train = F.col(split_col) == train
    training = df.where(is_train)
    m = training.count()
    cut = int((1 - fraction) * m)
    tail = (value_ranked(training, order, n=m)
            .withColumn(split_col, F.when(F.col("_rank") < cut, train).otherwise(validation))
            .drop("_rank"))
    return tail.unionByName(df.where(~is_train))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds 0..k-1 assigned round-robin over a seeded shuffle within each class."""
    return (hash_ranked(df, key, seed, group=label)
            .withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank"))


def shuffle_batches(df: DataFrame, key: str, batch_size: int = 256, seed: int = 42) -> DataFrame:
    """Seeded shuffle into mini-batches; every batch is full but possibly the last."""
    return (hash_ranked(df, key, seed)
            .withColumn("batch_index", F.floor(F.col("_rank") / batch_size).cast("bigint"))
            .withColumn("position", (F.col("_rank") % batch_size).cast("int"))
            .drop("_rank"))


def split_by_date(df: DataFrame, date_col: str, ranges: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Label rows by the inclusive date range containing them; rows outside all ranges drop."""
    split = None
    for name, start, end in ranges:
        cond = F.col(date_col).between(start, end)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    return df.withColumn("split", split).where(F.col("split").isNotNull())
