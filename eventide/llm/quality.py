"""Text quality as a sparse ensemble of rules over text statistics.

1. One pass turns each whole text into a dozen statistics: shares of kinds of characters, word
   lengths, repetition.
2. A small random forest is fitted on a bounded sample of labelled rows. Every path from a root
   to a node becomes a rule: a conjunction of conditions on statistics.
3. A logistic model with an L1 penalty weighs the rules and drops most of them.
4. The rules left are compiled into one Spark column expression, which scores all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.llm.words import WordHasher, text_bytes
from eventide.sources.tables import load

#: Bytes of each kind: capitals, small letters, digits, sentence marks, other ASCII signs, non-ASCII.
KINDS = {
    "capitals": range(65, 91), "small_letters": range(97, 123), "digits": range(48, 58),
    "sentence_marks": b".,;:!?'\"()-", "signs": b"#$%&*+/<=>@[\\]^_`{|}~", "beyond_ascii": range(128, 256),
}
STATISTICS = [*KINDS, "n_words", "word_length", "distinct_words", "repeated_words", "top_word",
              "words_per_line"]
CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")


def statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics of Arrow batches of (id, text); an empty text has zeros."""
    hasher = WordHasher()
    kinds = np.zeros((256, len(KINDS)))
    for at, codes in enumerate(KINDS.values()):
        kinds[list(codes), at] = 1
    for batch in batches:
        words, first, lengths = hasher.hashes(batch.column(1))
        data, offsets = text_bytes(batch.column(1))
        out = np.zeros((batch.num_rows, len(STATISTICS)))
        for i in range(batch.num_rows):
            own, n = words[first[i]:first[i + 1]], int(first[i + 1] - first[i])
            if not n:
                continue
            counts = np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256)
            size = lengths[first[i]:first[i + 1]].sum()
            times = np.unique(own, return_counts=True)[1]
            out[i, :len(KINDS)] = counts @ kinds / size
            out[i, len(KINDS):] = (n, size / n, len(times) / n, np.mean(own[1:] == own[:-1]) if n > 1 else 0,
                                   times.max() / n, n / (counts[10] + 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in out.T)],
                                         names=["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and the :data:`STATISTICS` of each row's whole text."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key")).alias("id"), text)
    return rows.mapInArrow(
        statistics_of, f"id {dict(rows.dtypes)['id']}, " + ", ".join(f"{s} double" for s in STATISTICS)).select(
        "id.id", "id.text_key", *STATISTICS)


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> list[Rule]:
    """Each path from a root to a node in a forest's ``toDebugString``, as conditions on features."""
    path: list[tuple[int, tuple[int, str, float]]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif found := CONDITION.match(line):
            depth, feature, sign, value = found.groups()
            path = [p for p in path if p[0] < len(depth)] + [(len(depth), (int(feature), sign, float(value)))]
            rules[tuple(condition for _, condition in path)] = None
    return list(rules)


def rule_holds(rule: Rule) -> Column:
    """1.0 where all of a rule's conditions hold, else 0.0."""
    tests = [F.col(STATISTICS[i]) <= v if sign == "<=" else F.col(STATISTICS[i]) > v for i, sign, v in rule]
    return reduce(Column.__and__, tests).cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the chance of a good text as a column over the statistics."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def score(self) -> Column:
        total = sum((rule_holds(rule) * weight for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble on rows of statistics with a 0/1 ``label``.

    At most ``max_rows`` rows are used, drawn by a hash of the id. With one class only the score
    is that class's label, with no rows 0.5.
    """
    sample = stored(labelled.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_rows), "labelled")
    seen = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -30.0, 1.0: 30.0}.get(next(iter(seen), None), 0.0), {})
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(features)
    rules = tree_rules(forest.toDebugString)
    matrix = sample.select("label", array_to_vector(F.array(*map(rule_holds, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(matrix)
    return RuleEnsemble(float(model.intercept), {
        rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w})


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", **fit: float) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for each row of ``docs``.

    ``labels`` marks ids with 0 or 1 in ``label_col``; other values are passed over. Only the text
    enters the score. Null and blank texts are scored as texts without words. Rows that repeat an id
    or have none are scored like others; ``text_key``, a hash of the text, tells them apart. An empty table
    gives an empty result.
    """
    statistics = stored(text_statistics(docs, id_col, text_col), "statistics")
    marks = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    rules = fit_rules(statistics.join(marks, "id"), **fit)
    return statistics.select(F.col("id").alias(id_col), rules.score.alias("score"), "text_key").select(
        id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_key")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from labels outside the held-out third."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    scores = score_quality(load(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
