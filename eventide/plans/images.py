"""A clean single-label image set from a hand-kept manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import hash_unit
from eventide.sources.sinks import write_table
from eventide.sources.tables import load

SPLITS = ("TRAIN", "VALIDATION", "TEST")
DRAW_SEED = 11


def judged_lines(manifest: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each manifest line as ``uri``, ``label`` and ``split`` with the ``reason`` for which it is rejected, if any.

    A line is ``[SPLIT,]uri,label``. Lines of one uri have to agree: if they name two labels or two splits, all
    of them are rejected. Lines rejected for themselves have no say in that.
    """
    fields = F.transform(F.split("line", ","), lambda field: F.trim(field))
    named = F.size("fields") == 3
    lines = manifest.select("line_no", "line", fields.alias("fields")).select(
        "line_no", "line", F.size("fields").isin(2, 3).alias("complete"),
        F.when(named, F.upper(F.get("fields", F.lit(0)))).alias("split"),
        F.get("fields", F.size("fields") - 2).alias("uri"),
        F.lower(F.get("fields", F.size("fields") - 1)).alias("label"))
    stored = blobs.select("uri").distinct().withColumn("stored", F.lit(True))
    reason = (F.when(~F.coalesce("complete", F.lit(False)), "not two or three fields")
              .when(F.col("uri") == "", "no uri").when(F.col("label") == "", "no label")
              .when(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(True)), "unknown split")
              .when(F.col("stored").isNull(), "no such file"))
    judged = lines.join(stored, "uri", "left").withColumn("reason", reason)
    agreed = judged.where("reason is null").groupBy("uri").agg(
        F.min("label").alias("one_label"), F.max("label").alias("other_label"),
        F.min("split").alias("one_split"), F.max("split").alias("other_split"))
    conflict = (F.when(F.col("one_label") != F.col("other_label"), "two labels")
                .when(F.col("one_split") != F.col("other_split"), "two splits"))
    return (judged.join(agreed, "uri", "left").withColumn("reason", F.coalesce("reason", conflict))
            .select("line_no", "line", "uri", "label", F.coalesce("split", "one_split").alias("split"), "reason"))


def image_dataset_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per usable image and, in ``image_rejected_lines``, every other line with its reason.

    An image without a named split gets one by a draw that depends only on its uri, so it keeps it when the
    manifest changes: 80% for training, 10% for validation and 10% for testing.
    """
    judged = write_table(judged_lines(load(spark, data_dir, "image_manifest"), load(spark, data_dir, "image_blobs")),
                         "image_judged_lines")
    write_table(judged.where("reason is not null").select("line_no", "line", "reason"), "image_rejected_lines")
    draw = hash_unit(DRAW_SEED, F.col("uri"))
    drawn = F.when(draw < 0.8, SPLITS[0]).when(draw < 0.9, SPLITS[1]).otherwise(SPLITS[2])
    images = judged.where("reason is null").groupBy("uri").agg(F.max("label").alias("label"), F.max("split").alias("split"))
    return write_table(images.withColumn("split", F.coalesce("split", drawn)), "image_dataset")
