"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a table; :func:`run` writes it as Parquet to the
shared working folder and hands it to the next one. All stages but the last return the columns of
``documents``, whatever their names. A stage names a row by ``doc_id`` and a hash of its text, so each of
several texts with one id is judged by itself. Null texts count as empty. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.exact_dedup import equal_documents
from eventide.llm.mixing import first_words, mix_sources
from eventide.llm.near_dedup import near_duplicates
from eventide.llm.pieces import encode_documents
from eventide.llm.quality import held_out, score_quality
from eventide.llm.storage import stored
from eventide.sources.tables import load


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_key`` are not among those of ``dropped``."""
    named = dropped.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(named["_id"]) & (F.xxhash64(docs["text"]) == named["_key"])
    return docs.join(named, same, "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the ``labels`` table, don't reject.

    Rows without an id are judged like others.
    """
    scores = score_quality(docs, load(spark, data_dir, "labels").filter(~held_out()))
    return _without(docs, scores.filter("predicted = 0"))


def drop_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id, once if rows repeat it.

    Rows without an id stay, all of them.
    """
    dropped = equal_documents(docs).filter("not kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias(
        "text_sha256"), F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("unnamed"))
    return (rows.join(dropped, ["doc_id", "text_sha256"], "left_anti")
            .dropDuplicates(["doc_id", "text_sha256", "unnamed"]).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay.
    """
    return _without(docs, near_duplicates(docs).filter("not kept"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the order of a mix to target weights, once for each pass that takes them.

    Where a source's target ends inside a document, that document's first words are taken. Rows are named by a
    hash of all their columns, so those without an id take part. Each of several equal rows has its own pieces,
    which are all joined to one of these rows.
    """
    others = F.xxhash64(*[c for c in docs.columns if c != "text"]).cast("string")
    keyed = docs.select(F.struct("*").alias("row"), F.sha2(F.concat_ws(":", others, "text"), 256).alias("id"),
                        "text", "source")
    pieces, _ = mix_sources(keyed, id_col="id")
    taken = pieces.filter("taken > 0").select("id", "size", "taken", "slot")
    text = F.when(F.col("taken") < F.col("size"), first_words(F.col("text"), F.col("taken"))).otherwise(F.col("text"))
    mixed = keyed.drop("source").dropDuplicates(["id"]).join(taken, "id").withColumn("text", text)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.sort("slot", "row.doc_id").select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, for the 32k merge vocabulary in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near_duplicates),
    ("mixing to target weights", mix_documents),
    ("SentencePiece encoding", encode_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
