"""Fitting feature transforms on training rows.

Fitting is one aggregation over all columns; the result is a small fitted
transformer from :mod:`eventide.models.prep` that is applied unchanged to
validation, test, request and stream rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.models.prep import (
    ArrayAssembler, MaxScalerModel, OneHotModel, SlotVocabularyModel, StandardScalerModel,
)
from eventide.operators.quantiles import long_values, value_at_ranks, value_counts_of
from eventide.operators.splits import ranked


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def fit_standardize(df: DataFrame, cols: Sequence[str]) -> StandardScalerModel:
    """Mean and **sample** standard deviation per column."""
    r = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"{c}__m"),
                                           F.stddev_samp(c).alias(f"{c}__s"))]).first()
    return StandardScalerModel.of(cols=list(cols), means=[_clean(r[f"{c}__m"]) for c in cols],
                                  stds=[_clean(r[f"{c}__s"]) for c in cols])


def fit_normalize(df: DataFrame, cols: Sequence[str], floor: float = 1e-7) -> StandardScalerModel:
    """Mean and **population** deviation per column, the divisor floored at ``floor``.

    A constant column keeps divisor ``floor`` and so scales to 0.0.
    """
    r = df.agg(*[e for c in cols for e in (
        F.avg(c).alias(f"{c}__m"), F.var_pop(c).alias(f"{c}__v"),
        F.min(c).alias(f"{c}__low"), F.max(c).alias(f"{c}__high"))]).first()
    means, stds = [], []
    for c in cols:
        var, constant = _clean(r[f"{c}__v"]), r[f"{c}__low"] == r[f"{c}__high"]
        means.append(_clean(float(r[f"{c}__low"]) if constant and var is not None else r[f"{c}__m"]))
        stds.append(max(math.sqrt(var), floor) if var is not None else None)
    return StandardScalerModel.of(cols=list(cols), means=means, stds=stds)


def fit_max_scale(df: DataFrame, cols: Sequence[str]) -> MaxScalerModel:
    """Column maxima (per column, over the fitting rows)."""
    r = df.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return MaxScalerModel.of(cols=list(cols), maxima=[_clean(r[c]) for c in cols])


def one_hot(col: str, values: Sequence, prefix: str, names: dict) -> OneHotModel:
    """One 0/1 column for each of ``values``, named ``prefix`` and the value's entry in ``names``."""
    return OneHotModel.of(col=col, values=list(values), names=[f"{prefix}{names[v]}" for v in values])


def encoding_slots(df: DataFrame, cols: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``feature``, ``value`` and ``slot_index`` of each slot of a one-hot encoding.

    Slots are in the order of ``cols``; a column of ``categorical`` has one per distinct
    value, sorted with NULL first, any other column has one in all. Values stay in Spark
    however many there are: they are ranked in ranges of their first two bytes, so there
    are at most 65,537 ranges for each column.
    """
    first_bytes = F.conv(F.rpad(F.substring(F.hex(F.encode("value", "UTF-8")), 1, 4), 4, "0"), 16, 10)
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(cols) if c in categorical])).alias("slot")).select("slot.*").distinct()
    numbers = df.sparkSession.createDataFrame(
        [(i, c, None) for i, c in enumerate(cols) if c not in categorical], "at int, feature string, value string")
    rank = F.when(F.col("value").isNull(), 0).otherwise(first_bytes.cast("int") + 1)
    return ranked(values.unionByName(numbers), [F.col("at"), F.col("value").asc_nulls_first()],
                  F.col("at") * 65_537 + rank).select("feature", "value", F.col("_rank").cast("int").alias("slot_index"))


def top_k_vocabulary(df: DataFrame, cols: Sequence[str], max_tokens: int = 5) -> DataFrame:
    """Most frequent values per column, slot 1 the most frequent, ties by value.

    Slot 0 is reserved for unknown values, so ``max_tokens - 1`` values are kept.
    The per-feature ranking is a ``row_number() <= k`` filter, which Spark
    evaluates as a group limit before the shuffle.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("value"))
    return (counts.withColumn("slot", F.row_number().over(w).cast("int"))
            .where(F.col("slot") <= max_tokens - 1)
            .select("feature", "value", "slot", "count"))


def vocabulary_model(vocab: DataFrame, cols: Sequence[str]) -> SlotVocabularyModel:
    rows = vocab.collect()
    out = {c: [] for c in cols}
    for r in rows:
        out[r["feature"]].append([r["value"], r["slot"]])
    return SlotVocabularyModel.of(vocab=out)


def array_assembler(numeric: Sequence[str], slotted: Sequence[str], width: int,
                    output: str = "features") -> ArrayAssembler:
    parts = [["num", c] for c in numeric] + [["slots", c, width] for c in slotted]
    return ArrayAssembler.of(parts=parts, output=output)


def quantile_cuts(df: DataFrame, cols: Sequence[str], max_bins: int = 256) -> DataFrame:
    """Exact cut points: for k in 1..max_bins-1 the value at 1-based rank ceil(k n / max_bins)."""
    counts = value_counts_of(df, cols)
    ranks = {c: sorted({math.ceil(k * counts[c] / max_bins) - 1 for k in range(1, max_bins)})
             for c in cols if counts.get(c)}
    found = value_at_ranks(df, cols, ranks, counts=counts)
    rows = []
    for c in cols:
        cuts = sorted(set(found.get(c, {}).values()))
        rows += [(c, i, v) for i, v in enumerate(cuts)]
    return df.sparkSession.createDataFrame(rows, "feature string, cut_index int, cut double")


def approx_quantile_cuts(df: DataFrame, cols: Sequence[str], max_bins: int = 256,
                         accuracy: int = 100_000) -> DataFrame:
    """Approximate cut points from ``percentile_approx`` (rank error about 1 / accuracy)."""
    probs = [k / max_bins for k in range(1, max_bins)]
    values = long_values(df, cols)
    rows = []
    for r in values.groupBy("feature").agg(
            F.percentile_approx("x", probs, accuracy).alias("cuts")).collect():
        cuts = sorted(set(r["cuts"]))
        rows += [(r["feature"], i, float(v)) for i, v in enumerate(cuts)]
    return df.sparkSession.createDataFrame(rows, "feature string, cut_index int, cut double")
