"""Intermediate tables in the session's shared working folder.

Writing a table cuts its lineage: executors lost later cost a re-read, not a
re-computation of everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventide.session import workspace_path


def new_folder(df: DataFrame, name: str) -> str:
    """A path in the working folder that no other run uses."""
    return workspace_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and return it as read from there."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
