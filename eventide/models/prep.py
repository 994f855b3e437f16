"""Fitted preparation steps as persistable ``pyspark.ml`` transformers.

Each transformer keeps its fitted statistics (means, maxima, vocabularies) as a
JSON parameter, so it saves and loads with ``Pipeline``/``PipelineModel`` like
any built-in stage and replays exactly the training-time arithmetic on new
rows, in batch or streaming plans. Statistics are small: one entry per column
or per kept category.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _StateTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, **values):
        return cls(state=json.dumps(values))

    @property
    def values(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class StandardScalerModel(_StateTransformer):
    """``(x - mean) / std`` per column, in place; 0.0 where std is 0 or undefined."""

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.values
        out = df
        for c, mean, std in zip(v["cols"], v["means"], v["stds"]):
            x = F.col(c).cast("double")
            if std is None or std == 0 or mean is None:
                out = out.withColumn(c, F.when(x.isNotNull(), F.lit(0.0)))
            else:
                out = out.withColumn(c, (x - F.lit(mean)) / F.lit(std))
        return out


class MaxScalerModel(_StateTransformer):
    """``x / max`` per column, in place; NULL where the maximum is 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.values
        out = df
        for c, m in zip(v["cols"], v["maxima"]):
            x = F.col(c).cast("double")
            out = out.withColumn(c, F.lit(None).cast("double") if not m else x / F.lit(m))
        return out


class OneHotModel(_StateTransformer):
    """One 0.0/1.0 column per fitted value, named ``<prefix><value>``; unseen gives all zeros."""

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.values
        col = F.col(v["col"])
        cols = []
        for value, name in zip(v["values"], v["names"]):
            hit = col.isNull() if value is None else (col == F.lit(value))
            cols.append(F.when(hit, 1.0).otherwise(0.0).alias(name))
        return df.select("*", *cols)


class SlotVocabularyModel(_StateTransformer):
    """Map each categorical column to its vocabulary slot (1..k); unknown and NULL give 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.values
        out = df
        for c, vocab in v["vocab"].items():
            slot = F.lit(0)
            pairs = []
            for value, s in vocab:
                pairs.extend([F.lit(value), F.lit(s)])
            if pairs:
                slot = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(c)), F.lit(0))
            out = out.withColumn(f"{c}__slot", F.when(F.col(c).isNull(), 0).otherwise(slot))
        return out


class ArrayAssembler(_StateTransformer):
    """Concatenate numeric columns and one-hot slot indicators into an array<double>.

    ``parts`` lists ``["num", col]`` entries and ``["slots", col, width]``
    entries; a slot column ``c__slot`` expands to ``width`` indicators.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.values
        items = []
        for part in v["parts"]:
            if part[0] == "num":
                items.append(F.coalesce(F.col(part[1]).cast("double"), F.lit(0.0)))
            else:
                slot = F.col(f"{part[1]}__slot")
                items += [F.when(slot == s, 1.0).otherwise(0.0) for s in range(part[2])]
        return df.withColumn(v["output"], F.array(*items))
