"""A mix of sources whose sizes follow target weights, as a low-discrepancy schedule.

Sizes are counted in words. A source's target is its weight's share of the whole mix, but at
most ``max_passes`` times its own size; what is over goes to the others by weight.

1. The mix is cut into slots of ``block_words`` words. Slot k takes the golden-ratio point
   frac(k * phi), mapped through the cumulative shares of the sources. So every stretch of the
   schedule, however short, holds the sources in nearly the wanted proportion.
2. Each source's documents are shuffled by a seeded hash and laid end to end, pass after pass,
   and cut into blocks of the same size.
3. The source's j-th slot takes its j-th block, found by one equi-join. The last block is cut
   where the target ends.

Ranks and running sums over a source are built from many buckets, so a source that holds a large
part of the rows is spread over tasks. Everything is written with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import load

GOLDEN = 0.6180339887498949
#: frac(GOLDEN * 2**20): the point's step over 2**20 slots, which keeps far slots precise.
GOLDEN_FAR = 0.6077874097403510
ROWS_PER_BUCKET = 100_000
CELLS = 4096
WORD = "[^\\x20\\x09-\\x0D]+"


def running_total(df: DataFrame, group: str, bucket: str, order: Sequence[str], value: Column,
                  name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the group, in order of (bucket, *order)."""
    df = df.withColumn("_value", value)
    within = Window.partitionBy(group).orderBy(bucket)
    before = df.groupBy(group, bucket).agg(F.sum("_value").alias("_sum")).select(
        group, bucket, (F.sum("_sum").over(within) - F.col("_sum")).alias("_before"))
    rows = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(before, [group, bucket])
            .withColumn(name, F.sum("_value").over(rows) - F.col("_value") + F.col("_before"))
            .drop("_value", "_before"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_passes: int) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` of each source.

    Sources are taken in order of how soon their ceiling is reached. ``level`` is what a weight of 1
    gets if all sources before this one are at their ceiling; the largest of these levels is the one at
    which nothing is left over. One row per source is ranked in one window; documents are summed before.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    ceiling = F.col("source_size") * float(max_passes)
    by_ratio = Window.orderBy(F.col("ceiling") / F.col("weight"), "source_no")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (per_source.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight).withColumn("ceiling", ceiling)
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_no", "source_size",
                    F.least("ceiling", F.col("level") * F.col("weight")).alias("target")))


def golden_point(slot: Column) -> Column:
    """frac(slot * phi) as a double, precise for very long schedules too."""
    far, near = F.floor(slot / 1048576), slot % 1048576
    x = far * GOLDEN_FAR % 1.0 + near * GOLDEN % 1.0
    return x - F.floor(x)


def slot_schedule(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """``source_no``, ``block`` (the source's own count of slots so far) and ``slot``.

    The schedule runs to three times the slots needed, by when even a source with a single
    block has been reached (gaps of the golden sequence are below 3 / share); slots beyond a
    source's target are left out.
    """
    quota = targets.withColumn("quota", F.ceil(F.floor("target") / block_words)).filter("quota > 0")
    by_no = Window.orderBy("source_no")
    every = Window.partitionBy()
    spans = quota.withColumn("until", F.sum("quota").over(by_no) / F.sum("quota").over(every)).withColumn(
        "from", F.lag("until", 1, 0.0).over(by_no))
    cells = spans.select("source_no", "quota", "from", "until", F.explode(F.sequence(
        F.floor(F.col("from") * CELLS), F.floor(F.col("until") * CELLS))).alias("cell"))
    needed = quota.agg(F.sum("quota")).first()[0] or 0
    slots = (spark.range(3 * needed + 8 if needed else 0).withColumnRenamed("id", "slot")
             .withColumn("point", golden_point(F.col("slot")))
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    placed = slots.join(cells, "cell").filter("point >= from and point < until").select(
        "source_no", "quota", "slot", F.floor(F.col("slot") / (3 * ROWS_PER_BUCKET)).alias("stretch"))
    ranked = running_total(placed, "source_no", "stretch", ["slot"], F.lit(1), "block")
    return ranked.filter("block < quota").select("source_no", "block", "slot")


def mix_pieces(sizes: DataFrame, targets: DataFrame, block_words: int, max_passes: int,
               seed: int) -> DataFrame:
    """For every row of ``sizes`` (id, source_no, size) and pass: ``taken`` words, which are its
    first ones, and the ``slot`` at which it enters the mix (null if it takes none)."""
    spark = sizes.sparkSession
    buckets = sizes.count() // ROWS_PER_BUCKET + 1
    draw = F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit((1 << 40) - 1))
    shuffled = sizes.withColumn("draw", draw).withColumn(
        "bucket", F.floor(F.col("draw") * buckets / (1 << 40)))
    order = ["draw", "id", "size"]
    laid = running_total(shuffled, "source_no", "bucket", order, F.col("size"), "start")
    # Rows that repeat an id without words start at one word; their place in the bucket tells them apart.
    laid = laid.withColumn("place", F.row_number().over(Window.partitionBy("source_no", "bucket").orderBy(*order)))
    laid = laid.join(targets.select("source_no", "source_size", F.floor("target").alias("words")), "source_no")
    passes = laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))).withColumn(
        "begin", F.col("start") + F.col("pass") * F.col("source_size"))
    finish = F.least(F.col("begin") + F.col("size"), "words")
    pieces = passes.withColumn("finish", finish).withColumn("block", F.explode_outer(F.when(
        F.col("begin") < F.col("finish"), F.sequence(
            F.floor(F.col("begin") / block_words), F.floor((F.col("finish") - 1) / block_words)))))
    slots = slot_schedule(spark, targets, block_words)
    overlap = (F.least(F.col("finish"), (F.col("block") + 1) * block_words)
               - F.greatest(F.col("begin"), F.col("block") * block_words))
    return (pieces.join(slots, ["source_no", "block"], "left")
            .groupBy("id", "source_no", "start", "place", "size", "pass")
            .agg(F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), overlap)), F.lit(0)).alias("taken"),
                 F.min("slot").alias("slot")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_passes: int = 2, block_words: int = 128, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """How much of each document a mix of the sources takes.

    Sources, in code-point order with null last, get ``weights`` in turn. The mix holds ``share``
    times all words. Returns two tables: one row per document and pass (``id``, ``source_no``,
    ``start``, ``place``, ``size``, ``pass``, ``taken``, ``slot``) and one per source
    (:func:`source_targets`). Same rows and seed, same result.

    A null text has size 0 and takes nothing. Rows that repeat an id are each counted. Sources
    without words get target 0. An empty table gives empty results.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD))
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               words.cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, max_passes), "targets")
    numbered = sizes.join(targets.select("source", "source_no"),
                          sizes["source"].eqNullSafe(targets["source"])).select("id", "source_no", "size")
    return mix_pieces(numbered, targets, block_words, max_passes, seed), targets


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    pieces, targets = mix_sources(load(spark, data_dir, "documents"))
    taken = pieces.groupBy("id", "source_no", "start", "place", "size").agg(F.sum("taken").alias("taken"))
    return taken.join(targets, "source_no").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, spaces unchanged."""
    parts = F.regexp_extract_all(text, F.lit("[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+"), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")
