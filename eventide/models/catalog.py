"""Saved models, found by what they were trained on.

A model is stored once for each state of its training tables and each choice of settings. Jobs that score or
explain ask for it here: they load what is saved, and train only where nothing is. When a table is replaced or
grows, its files change, so the next job trains anew and no job scores with a model of older data.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.models.boosting import load_json, save_json
from eventide.models.registry import model_path


class SavedModel(NamedTuple):
    """Where a model is saved, and its card: a JSON document of statistics, weights or trees."""

    folder: str
    card: dict


def training_mark(spark: SparkSession, tables: Sequence[str], settings: dict) -> str:
    """A name for the present files of ``tables`` (paths) together with the settings.

    Only names, sizes and times are read, by the executors.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count(F.lit(1)), F.bit_xor("file")).first()
    return hashlib.sha256(json.dumps([*state, settings], sort_keys=True, default=str).encode()).hexdigest()[:20]


def _card(spark: SparkSession, path: str) -> dict | None:
    try:
        return load_json(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def saved_model(spark: SparkSession, name: str, tables: Sequence[str], settings: dict,
                train: Callable[[str], dict], again: bool = False) -> SavedModel:
    """The model ``name`` of these tables and settings, trained if it isn't saved or if asked to ``again``.

    ``train`` takes the model's folder, may save stages below it, and returns the card. The card is written
    last, so a model that was only partly saved counts as not saved.
    """
    folder = model_path(spark, f"{name}-{training_mark(spark, tables, settings)}")
    card = None if again else _card(spark, f"{folder}/card")
    if card is None:
        save_json(spark, train(folder), f"{folder}/card")
        card = load_json(spark, f"{folder}/card")
    return SavedModel(folder, card)
