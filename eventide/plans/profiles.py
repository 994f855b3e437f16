"""Profiles and simple preparations of the flat training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.scalar import recode
from eventide.operators import profile
from eventide.sources.sinks import write_table
from eventide.sources.tables import load

TERRAIN = ("elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
           "vertical_distance_to_hydrology", "horizontal_distance_to_roadways",
           "hillshade_9am", "hillshade_noon", "hillshade_3pm",
           "horizontal_distance_to_fire_points")
SPEND = ("fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen")
HOUSING_FEATURES = tuple(f"x{i:02d}" for i in range(1, 14))
PENGUIN_MEASURES = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g")
TUMOUR_FEATURES = ("mean_radius", "mean_texture", "mean_perimeter", "mean_area", "mean_smoothness")

# Wholesale channel codes to the binary label: 1 (hotel, restaurant, cafe) stays 1, 2 becomes 0.
CHANNEL_LABEL = {1: 1, 2: 0}


def describe_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the terrain measures, stored for scoring and read back."""
    stats = profile.describe(load(spark, data_dir, "forest_cover"), TERRAIN)
    return write_table(stats, "forest_cover_statistics")


def missing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_profile(load(spark, data_dir, "penguins"))


def feature_skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.skewness(load(spark, data_dir, "wholesale_customers"), SPEND)


def correlation_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(load(spark, data_dir, "housing"),
                                      HOUSING_FEATURES + ("target",))


def value_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(load(spark, data_dir, "housing"), "target", 10)


def box_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(load(spark, data_dir, "wholesale_customers"), SPEND)


def kernel_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kernel_density(load(spark, data_dir, "housing"), "target", 1000)


def pair_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pair_density(load(spark, data_dir, "penguins"), PENGUIN_MEASURES, 10)


def wholesale_value_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(load(spark, data_dir, "wholesale_customers"), ["channel", "region"])


def penguin_species_distinct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "penguins").select("species", "island").distinct()


def infer_feature_roles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.infer_roles(load(spark, data_dir, "penguins"), "species", ["penguin_id"])


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows without a NULL (or NaN) in any column."""
    return df.na.drop("any")


def drop_missing_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(load(spark, data_dir, "forest_cover"))


def wholesale_labelled(df: DataFrame) -> DataFrame:
    """Wholesale rows with ``channel`` replaced by the binary ``label``."""
    others = [c for c in df.columns if c != "channel"]
    return df.select(*others, recode(F.col("channel"), CHANNEL_LABEL, "int").alias("label"))


def wholesale_label_recode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wholesale_labelled(load(spark, data_dir, "wholesale_customers"))


def read_features_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Pair a feature table with a label table on a key column (inner equi-join)."""
    return features.join(labels, key, "inner")


def tumour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumour features paired with their diagnosis."""
    rows = read_features_labels(load(spark, data_dir, "tumour_features"),
                                load(spark, data_dir, "tumour_labels"), "sample_id")
    return rows.select("sample_id", *TUMOUR_FEATURES, "diagnosis")


def tumour_training_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumour_rows(spark, data_dir)


def index_labels(df: DataFrame, col: str, order: str) -> DataFrame:
    """Class to integer by first appearance in ``order``; one row per non-NULL class.

    The ranking runs over one row per class, after the aggregation.
    """
    firsts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.min(order).alias(f"first_{order}")))
    rank = F.row_number().over(Window.orderBy(f"first_{order}", col)) - 1
    return firsts.select(col, rank.cast("int").alias("label_index"), f"first_{order}")


def penguin_label_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_labels(load(spark, data_dir, "penguins"), "species", "penguin_id")


# DuckDB statements over the tables registered as views under their own names.
def _describe_sql() -> str:
    parts = []
    for c in TERRAIN:
        parts.append(
            f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, "
            f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
            f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM forest_cover")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_FEATURES_SQL = _describe_sql()

FEATURE_SKEWNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN count({c}) < 3 OR var_pop({c}) = 0 THEN NULL "
    f"ELSE skewness({c}) END AS skewness FROM wholesale_customers" for c in SPEND)

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + ("CASE WHEN var_pop(" + a + ") > 0 THEN 1.0 END" if a == b else f"corr({a}, {b})")
    + " AS corr FROM housing"
    for a in HOUSING_FEATURES + ("target",) for b in HOUSING_FEATURES + ("target",))

VALUE_HISTOGRAM_SQL = """
WITH r AS (SELECT CASE WHEN min(target) = max(target) THEN min(target) - 0.5 ELSE min(target) END AS lo,
                  CASE WHEN min(target) = max(target) THEN max(target) + 0.5 ELSE max(target) END AS hi
           FROM housing),
g AS (SELECT CAST(i AS INTEGER) AS bin_index, lo + i * (hi - lo) / 10 AS lower,
             lo + (i + 1) * (hi - lo) / 10 AS upper FROM r, range(10) t(i)),
b AS (SELECT least(greatest(CAST(floor((target - lo) / ((hi - lo) / 10)) AS INTEGER), 0), 9) AS bin_index
      FROM housing, r WHERE target IS NOT NULL)
SELECT g.bin_index, g.lower, g.upper, count(b.bin_index) AS count
FROM g LEFT JOIN b USING (bin_index) GROUP BY ALL ORDER BY bin_index
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, q1, med AS median, q3, q3 - q1 AS iqr, lw AS lower_whisker,
       uw AS upper_whisker,
       (SELECT count(*) FROM wholesale_customers WHERE {c} < lw OR {c} > uw) AS outliers
FROM (SELECT q1, med, q3,
        (SELECT min({c}) FROM wholesale_customers WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lw,
        (SELECT max({c}) FROM wholesale_customers WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS uw
      FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
                   quantile_cont({c}, 0.75) AS q3 FROM wholesale_customers))""" for c in SPEND)

KERNEL_DENSITY_SQL = """
WITH s AS (SELECT count(target) AS n, stddev_samp(target) AS sd, min(target) AS lo,
                  max(target) AS hi FROM housing),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo - 0.5 * (hi - lo) AS a,
             (hi + 0.5 * (hi - lo) - (lo - 0.5 * (hi - lo))) / 999 AS step FROM s),
g AS (SELECT CAST(i AS INTEGER) AS point_index, a + i * step AS x, n, h FROM p, range(1000) t(i))
SELECT point_index, x, sum(exp(-0.5 * ((x - target) / h) * ((x - target) / h)))
         / (n * h * sqrt(2 * pi())) AS density
FROM g, housing WHERE target IS NOT NULL GROUP BY point_index, x, n, h ORDER BY point_index
"""


def _pair_density_sql() -> str:
    bins = []
    for c in PENGUIN_MEASURES:
        bins.append(
            f"CASE WHEN {c} IS NOT NULL THEN least(greatest(CAST(floor(({c} - r_{c}.lo) / "
            f"((r_{c}.hi - r_{c}.lo) / 10)) AS INTEGER), 0), 9) END AS b_{c}")
    ranges = ", ".join(
        f"(SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo, "
        f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi FROM penguins) r_{c}"
        for c in PENGUIN_MEASURES)
    parts = []
    for i, a in enumerate(PENGUIN_MEASURES):
        for b in PENGUIN_MEASURES[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, b_{a} AS bin_a, b_{b} AS bin_b, "
                         f"count(*) AS count FROM binned WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL "
                         f"GROUP BY ALL")
    return (f"WITH binned AS (SELECT {', '.join(bins)} FROM penguins, {ranges})\n"
            + "\nUNION ALL\n".join(parts))


PAIR_DENSITY_SQL = _pair_density_sql()

WHOLESALE_VALUE_COUNTS_SQL = """
SELECT feature, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM (SELECT 'channel' AS feature, channel AS value FROM wholesale_customers
      UNION ALL SELECT 'region', region FROM wholesale_customers)
WHERE value IS NOT NULL GROUP BY feature, value ORDER BY feature, count DESC, value
"""

PENGUIN_SPECIES_DISTINCT_SQL = "SELECT DISTINCT species, island FROM penguins"

DROP_MISSING_ROWS_SQL = "SELECT * FROM forest_cover WHERE COLUMNS(*) IS NOT NULL"

WHOLESALE_LABEL_RECODE_SQL = """
SELECT customer_id, region, fresh, milk, grocery, frozen, detergents_paper, delicassen,
       CAST(CASE channel WHEN 1 THEN 1 WHEN 2 THEN 0 END AS INTEGER) AS label
FROM wholesale_customers
"""

TUMOUR_TRAINING_ROWS_SQL = """
SELECT f.sample_id, mean_radius, mean_texture, mean_perimeter, mean_area, mean_smoothness, diagnosis
FROM tumour_features f JOIN tumour_labels l USING (sample_id)
"""

PENGUIN_LABEL_INDEX_SQL = """
SELECT species, CAST(row_number() OVER (ORDER BY min(penguin_id), species) - 1 AS INTEGER) AS label_index,
       min(penguin_id) AS first_penguin_id
FROM penguins WHERE species IS NOT NULL GROUP BY species
"""

MISSING_PROFILE_SQL = """
SELECT column_name, spark_type, null_count, n - null_count AS non_null_count FROM (
  SELECT 'penguin_id' AS column_name, 'bigint' AS spark_type, count(*) FILTER (WHERE penguin_id IS NULL) AS null_count, count(*) AS n, 0 AS pos FROM penguins
  UNION ALL SELECT 'species', 'string', count(*) FILTER (WHERE species IS NULL), count(*), 1 FROM penguins
  UNION ALL SELECT 'island', 'string', count(*) FILTER (WHERE island IS NULL), count(*), 2 FROM penguins
  UNION ALL SELECT 'bill_length_mm', 'double', count(*) FILTER (WHERE bill_length_mm IS NULL OR isnan(bill_length_mm)), count(*), 3 FROM penguins
  UNION ALL SELECT 'bill_depth_mm', 'double', count(*) FILTER (WHERE bill_depth_mm IS NULL OR isnan(bill_depth_mm)), count(*), 4 FROM penguins
  UNION ALL SELECT 'flipper_length_mm', 'double', count(*) FILTER (WHERE flipper_length_mm IS NULL OR isnan(flipper_length_mm)), count(*), 5 FROM penguins
  UNION ALL SELECT 'body_mass_g', 'double', count(*) FILTER (WHERE body_mass_g IS NULL OR isnan(body_mass_g)), count(*), 6 FROM penguins
  UNION ALL SELECT 'sex', 'string', count(*) FILTER (WHERE sex IS NULL), count(*), 7 FROM penguins
  UNION ALL SELECT 'study_year', 'bigint', count(*) FILTER (WHERE study_year IS NULL), count(*), 8 FROM penguins
) ORDER BY pos
"""
