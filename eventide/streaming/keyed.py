"""A stored table with one row per key that a stream keeps up to date.

Each micro-batch leaves its own folder of rows already combined by key, written with overwrite, so a replayed
batch replaces its earlier attempt. When the stream has drained, the folders that are new are merged into the
table. How late a row arrives makes no difference, as the whole table takes part in the merge and the stream
keeps no state that could expire.

The table alternates between two folders and a small note says which one holds, and up to which batch. The note is
written last: after a stop at any point the merge is done again from the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.sinks import read_if_written
from eventide.streaming.jobs import batch_folders, run_foreach_batch

Combine = Callable[[DataFrame], DataFrame]


def _note(spark: SparkSession, root: str) -> tuple[int, int]:
    """The folder that holds (0 or 1) and the last batch in it; (1, -1) before the first merge."""
    written = read_if_written(spark, f"{root}/note")
    row = None if written is None else written.first()
    return (1, -1) if row is None else (row["side"], row["upto"])


def merge_batches(spark: SparkSession, root: str, combine: Combine) -> DataFrame | None:
    """Merge the batches that the table lacks into it; None if nothing was ever stored."""
    side, upto = _note(spark, root)
    table = read_if_written(spark, f"{root}/table-{side}") if upto >= 0 else None
    batches = read_if_written(spark, f"{root}/batches")
    if batches is None:
        return table
    new = batches.where(F.col("batch") > upto)
    last = new.agg(F.max("batch")).first()[0]
    if last is None:
        return table
    new = new.drop("batch")
    merged = combine(new if table is None else table.unionByName(new))
    merged.write.mode("overwrite").parquet(f"{root}/table-{1 - side}")
    spark.createDataFrame([(1 - side, last)], "side int, upto long").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/note")
    return spark.read.parquet(f"{root}/table-{1 - side}")


def land_by_key(stream: DataFrame, combine: Combine, root: str, checkpoint: str) -> DataFrame:
    """Run the stream until it has drained and return the stored table.

    ``combine`` makes one row per key of any set of rows, and gives the same whether it is applied to all rows at
    once or to parts and then to what they gave. Its result has the stream's columns.
    """
    spark = stream.sparkSession
    write_batch = batch_folders(f"{root}/batches")
    run_foreach_batch(stream, lambda batch, batch_id: write_batch(combine(batch), batch_id), checkpoint)
    table = merge_batches(spark, root, combine)
    return spark.createDataFrame([], stream.schema) if table is None else table
