"""Table profiling: summaries, missing values, moments, correlations and the
tables behind histograms, box plots, density curves and scatter matrices.

Each profile is one or two aggregation passes over all listed columns at once;
only per-feature statistics (bounded by the number of columns and bins) reach
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.quantiles import interpolated_quantiles


def _stats_frame(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles, max (NULLs ignored)."""
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        exprs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                  F.max(x).alias(f"{c}__max")]
    r = df.agg(*exprs).first()
    counts = {c: int(r[f"{c}__n"]) for c in cols}
    qs = interpolated_quantiles(df, cols, [0.25, 0.5, 0.75], counts=counts)
    rows = []
    for c in cols:
        if counts[c] == 0:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        std = r[f"{c}__std"]
        if std is not None and math.isnan(std):
            std = None
        rows.append((c, counts[c], r[f"{c}__mean"], std, r[f"{c}__min"], *qs[c], r[f"{c}__max"]))
    return _stats_frame(df, rows, "feature string, count bigint, mean double, std double, "
                        "min double, p25 double, p50 double, p75 double, max double")


def missing_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and non-NULL count per column in schema order; NaN counts as NULL."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(field.name))
    exprs.append(F.count(F.lit(1)).alias("__rows"))
    r = df.agg(*exprs).collect()[0]
    rows = [(f.name, f.dataType.simpleString(), r[f.name], r["__rows"] - r[f.name])
            for f in df.schema.fields]
    return _stats_frame(df, rows, "column_name string, spark_type string, null_count bigint, "
                        "non_null_count bigint")


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness per column; NULL for n < 3 or zero variance."""
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [F.count(x).alias(f"{c}__n"), F.skewness(x).alias(f"{c}__g"),
                  F.var_pop(x).alias(f"{c}__v")]
    r = df.agg(*exprs).collect()[0]
    rows = []
    for c in cols:
        n, g, v = r[f"{c}__n"], r[f"{c}__g"], r[f"{c}__v"]
        if n < 3 or v is None or v == 0 or g is None or math.isnan(g):
            rows.append((c, None))
        else:
            rows.append((c, g * math.sqrt(n * (n - 1)) / (n - 2)))
    return _stats_frame(df, rows, "feature string, skewness double")


def _merge_moments(a, b):
    """Combine (n, mean_x, mean_y, c_xy, m2_x, m2_y) of two row sets (Chan et al. 1979)."""
    n = a[0] + b[0]
    if a[0] == 0:
        return b
    if b[0] == 0:
        return a
    dx, dy = b[1] - a[1], b[2] - a[2]
    f = a[0] * b[0] / n
    return (n, a[1] + dx * b[0] / n, a[2] + dy * b[0] / n, a[3] + b[3] + dx * dy * f,
            a[4] + b[4] + dx * dx * f, a[5] + b[5] + dy * dy * f)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise complete rows.

    Each task computes, per column pair, the count, means and centred
    co-moments of its rows with both values present; the driver merges these
    per-task moments, so the work is one pass and the collected size is tasks
    times pairs.
    """
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def moments(batches):
        acc = {p: (0, 0.0, 0.0, 0.0, 0.0, 0.0) for p in pairs}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in cols])
            ok = ~np.isnan(x)
            for i, j in pairs:
                m = ok[:, i] & ok[:, j]
                n = int(m.sum())
                if n == 0:
                    continue
                a, b = x[m, i], x[m, j]
                ma, mb = a.mean(), b.mean()
                da, db = a - ma, b - mb
                part = (n, ma, mb, float(da @ db), float(da @ da), float(db @ db))
                acc[(i, j)] = _merge_moments(acc[(i, j)], part)
        rows = [(i, j, *acc[(i, j)]) for i, j in pairs]
        names = ["i", "j", "n", "mx", "my", "cxy", "m2x", "m2y"]
        yield pa.RecordBatch.from_arrays([pa.array([r[t] for r in rows]) for t in range(8)],
                                         names=names)

    schema = "i long, j long, n long, mx double, my double, cxy double, m2x double, m2y double"

    def merge_pairs(frames):
        pdf = pd.concat(list(frames), ignore_index=True)
        if not len(pdf):
            return
        out = []
        for (i, j), grp in pdf.groupby(["i", "j"], sort=False):
            acc = (0, 0.0, 0.0, 0.0, 0.0, 0.0)
            for row in grp.itertuples(index=False):
                acc = _merge_moments(acc, (row.n, row.mx, row.my, row.cxy, row.m2x, row.m2y))
            out.append((i, j, *acc))
        yield pd.DataFrame(out, columns=["i", "j", "n", "mx", "my", "cxy", "m2x", "m2y"])

    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    per_task = numeric.mapInArrow(moments, schema)
    if numeric.rdd.getNumPartitions() > 64:
        # Merge the per-task moments of each pair on the executors: one row per pair remains.
        per_task = per_task.repartition("i", "j").mapInPandas(merge_pairs, schema)
    parts = per_task.collect()
    merged = {p: (0, 0.0, 0.0, 0.0, 0.0, 0.0) for p in pairs}
    for r in parts:
        key = (r["i"], r["j"])
        merged[key] = _merge_moments(merged[key], tuple(r[t] for t in
                                                        ("n", "mx", "my", "cxy", "m2x", "m2y")))
    value: dict[tuple[str, str], float | None] = {}
    for (i, j), (n, _, _, cxy, m2x, m2y) in merged.items():
        a, b = cols[i], cols[j]
        if n < 2 or m2x <= 0 or m2y <= 0:
            corr = None
        elif i == j:
            corr = 1.0
        else:
            corr = max(-1.0, min(1.0, cxy / math.sqrt(m2x * m2y)))
        value[(a, b)] = value[(b, a)] = corr
    rows = [(a, b, value[(a, b)]) for a in cols for b in cols]
    return _stats_frame(df, rows, "col_a string, col_b string, corr double")


def _range(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    r = df.agg(*[e for c in cols for e in (F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                                           F.max(F.col(c).cast("double")).alias(f"{c}__hi"))]
               ).collect()[0]
    return {c: (r[f"{c}__lo"], r[f"{c}__hi"]) for c in cols}


def _equal_width(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def bin_index(x, lo: float, hi: float, bins: int):
    """Equal-width bin of ``x`` in [lo, hi]; the last bin is closed."""
    width = (hi - lo) / bins
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts over non-NULL values, every bin listed, the last bin closed."""
    lo, hi = _range(df, [col])[col]
    spark = df.sparkSession
    schema = "bin_index int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = _equal_width(lo, hi)
    width = (hi - lo) / bins
    counts = (df.where(F.col(col).isNotNull())
              .select(bin_index(F.col(col).cast("double"), lo, hi, bins).alias("bin_index"))
              .groupBy("bin_index").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame(
        [(i, lo + i * width, lo + (i + 1) * width) for i in range(bins)],
        "bin_index int, lower double, upper double")
    return (grid.join(counts, "bin_index", "left")
            .select("bin_index", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin_index"))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count."""
    qs = interpolated_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = []
    exprs = []
    for c in cols:
        q1, med, q3 = qs[c]
        if q1 is None:
            fences.append((c, None, None, None, None))
            continue
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences.append((c, q1, med, q3, iqr))
        x = F.col(c).cast("double")
        exprs += [F.min(F.when(x >= F.lit(lo_f), x)).alias(f"{c}__lw"),
                  F.max(F.when(x <= F.lit(hi_f), x)).alias(f"{c}__uw")]
    r = df.agg(*exprs).collect()[0] if exprs else None
    exprs = []
    for c, q1, _, _, _ in fences:
        if q1 is None:
            continue
        x = F.col(c).cast("double")
        lw, uw = r[f"{c}__lw"], r[f"{c}__uw"]
        exprs.append(F.count_if((x < F.lit(lw)) | (x > F.lit(uw))).alias(c))
    out = df.agg(*exprs).collect()[0] if exprs else None
    rows = []
    for c, q1, med, q3, iqr in fences:
        if q1 is None:
            rows.append((c, None, None, None, None, None, None, 0))
        else:
            rows.append((c, q1, med, q3, iqr, r[f"{c}__lw"], r[f"{c}__uw"], out[c]))
    return _stats_frame(df, rows, "feature string, q1 double, median double, q3 double, "
                        "iqr double, lower_whisker double, upper_whisker double, outliers bigint")


def kernel_density(df: DataFrame, col: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid.

    Values are first counted per distinct value. Each task then adds up the kernels
    of all its values on the whole grid, and the tasks' ``points`` sums are added.
    """
    x = F.col(col).cast("double")
    r = df.where(x.isNotNull()).agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                                    F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    spark = df.sparkSession
    schema = "point_index int, x double, density double"
    n, s, lo, hi = r["n"], r["s"], r["lo"], r["hi"]
    if not n or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = np.linspace(lo - 0.5 * (hi - lo), hi + 0.5 * (hi - lo), points)

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            values, counts = (batch.column(i).to_numpy() for i in (0, 1))
            for at in range(0, len(values), 1000):
                z = (grid[:, None] - values[at:at + 1000]) / h
                total += np.exp(-0.5 * z * z) @ counts[at:at + 1000]
        yield pa.RecordBatch.from_pydict({"point_index": pa.array(range(points), pa.int32()), "x": grid, "total": total})

    distinct = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (distinct.mapInArrow(kernels, "point_index int, x double, total double")
            .groupBy("point_index", "x").agg((F.sum("total") * F.lit(norm)).alias("density"))
            .orderBy("point_index"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts per (bin_a, bin_b) cell for every column pair, all pairs in one shuffle."""
    ranges = {c: _equal_width(*v) if v[0] is not None else None
              for c, v in _range(df, cols).items()}
    cells = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            if ranges[a] is None or ranges[b] is None:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            cells.append(F.when(both, F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                bin_index(F.col(a).cast("double"), *ranges[a], bins).alias("bin_a"),
                bin_index(F.col(b).cast("double"), *ranges[b], bins).alias("bin_b"))))
    if not cells:
        return df.sparkSession.createDataFrame(
            [], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    exploded = df.select(F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c"))
    return (exploded.groupBy("c.col_a", "c.col_b", "c.bin_a", "c.bin_b")
            .agg(F.count(F.lit(1)).alias("count")))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies and shares of the non-NULL values of each column, largest first."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    # One total per listed column.
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    return (counts.join(F.broadcast(totals), "feature")
            .select("feature", "value", "count", (F.col("count") / F.col("total")).alias("share"))
            .orderBy("feature", F.desc("count"), "value"))


def infer_roles(df: DataFrame, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Role per column from its type: label, key, categorical (strings) or numeric."""
    rows = []
    for pos, field in enumerate(df.schema.fields):
        kind = field.dataType.simpleString()
        if field.name == label:
            role = "label"
        elif field.name in keys:
            role = "key"
        elif kind == "string":
            role = "categorical"
        elif kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or \
                kind.startswith("decimal"):
            role = "numeric"
        else:
            role = "other"
        rows.append((field.name, pos, kind, role))
    return _stats_frame(df, rows, "column_name string, position int, spark_type string, role string")
