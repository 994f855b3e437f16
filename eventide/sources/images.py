"""Image manifests: ``[SPLIT,]uri,label`` lines joined to stored file bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_manifest(lines: DataFrame, text: str = "line", key: str = "line_no") -> DataFrame:
    """Split lines on commas: three fields are split, uri, label; two are uri, label.

    Values stay exactly as written. Other field counts (empty lines included) give no row.
    """
    parts = F.split(F.col(text), ",", -1)
    n = F.size(parts)
    return (lines.select(key, parts.alias("_p"), n.alias("_n"))
            .where(F.col("_n").isin(2, 3))
            .select(key,
                    F.when(F.col("_n") == 3, F.col("_p")[0]).alias("split"),
                    F.when(F.col("_n") == 3, F.col("_p")[1]).otherwise(F.col("_p")[0]).alias("uri"),
                    F.when(F.col("_n") == 3, F.col("_p")[2]).otherwise(F.col("_p")[1]).alias("label")))


def standard_base64(content):
    """Base64 with padding and no line breaks (Spark may chunk its output at 76 characters)."""
    return F.regexp_replace(F.base64(content), "[\\r\\n]", "")


def attach_blobs(manifest: DataFrame, blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (rows with base64 content, parsed lines whose file is missing).

    ``blobs`` has ``uri`` and ``content`` columns, as the ``binaryFile`` source
    gives (its ``path`` renamed to ``uri``). The missing list reads only uris.
    """
    rows = manifest.join(blobs.select("uri", "content"), "uri", "inner").select(
        "line_no", "split", "uri", "label", standard_base64(F.col("content")).alias("content_b64"))
    missing = manifest.join(blobs.select("uri"), "uri", "left_anti").select(
        "line_no", "split", "uri", "label")
    return rows, missing


def read_binary_files(spark, pattern: str) -> DataFrame:
    """Stored files as (uri, content, length, modified_at) through the ``binaryFile`` source."""
    return (spark.read.format("binaryFile").load(pattern)
            .select(F.col("path").alias("uri"), "content", "length",
                    F.col("modificationTime").alias("modified_at")))
