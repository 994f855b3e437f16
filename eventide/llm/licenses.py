"""License statements in documents, by an exact set-similarity join with templates.

A text block holds a template if at least ``least_share`` of the template's distinct words occur in it.
Blocks are overlapping windows of words and span line breaks, as notices are mostly wrapped. A window is three
times as long as the longest template and begins every such length, so a passage of up to twice that length lies
whole in one. All pairs are found without comparing every block with every template:

1. Words are ordered by how many blocks hold them, rarest first.
2. Two sets that share enough words also share one among their rarest (prefix filter), so blocks and
   templates are joined on those words only.
3. Blocks with too few template words are left out (length filter), and so are pairs whose first
   common word comes too late for enough others to follow (positional filter).
4. The pairs left are counted in full.

Fixed phrases are also located word by word. Everything is written with DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import load

#: Labels of phrases that name a license.
PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}
#: Sentences that licenses and license notices are known by, with their labels.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
}
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered_words(text: Column) -> Column:
    """A text's words in order, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN), "")


def _holds_all(share: float, words: int) -> int:
    return math.ceil(share * words - 1e-9)


def _windows(words: DataFrame, vocabulary: Column, step: int) -> DataFrame:
    """``id``, ``block`` and the distinct ``words`` of the vocabulary in each window of three steps."""
    count = F.ceil(F.size("all") / step).cast("int")
    own = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda i: F.array_intersect(
        F.slice("all", i * step + 1, F.lit(step)), vocabulary))
    steps = words.select("id", own.alias("own"))
    after = [F.slice("own", F.lit(k), F.size("own")) for k in (2, 3)]
    zipped = F.arrays_zip(F.col("own").alias("a"), after[0].alias("b"), after[1].alias("c"))
    none = F.array().cast("array<string>")
    return steps.select("id", F.posexplode(zipped).alias("block", "part")).select("id", "block", F.array_distinct(
        F.concat("part.a", F.coalesce("part.b", none), F.coalesce("part.c", none))).alias("words"))


def template_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: Mapping[str, str] = TEMPLATES, least_share: float = 0.8) -> DataFrame:
    """Every (``id``, ``block`` number, ``label``, ``share``) where a window of the text holds a template.

    ``share`` is the part of the template's distinct words in the window. A passage can lie in several. The templates are a parameter,
    so the tables made from them are as small as they are. Null texts have no blocks.
    """
    sets = {text: frozenset(text.split()) for text in templates}
    vocabulary = F.array(*[F.lit(w) for w in sorted(frozenset().union(*sets.values()))])
    least = min(_holds_all(least_share, len(own)) for own in sets.values())
    texts = docs.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), lowered_words(F.col(text_col).cast("string")).alias("all"))
    words = stored(_windows(texts, vocabulary, max(len(text.split()) for text in templates))
                   .filter(F.size("words") >= least), "template-words")
    counts = {r["word"]: r["n"] for r in words.select(F.explode("words").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = {w: i for i, w in enumerate(sorted(frozenset().union(*sets.values()), key=lambda w: (counts.get(w, 0), w)))}
    index = []
    for text, own in sets.items():
        need, ranked = _holds_all(least_share, len(own)), sorted(own, key=order.__getitem__)
        index += [(order[w], at, len(own), need, ranked, templates[text]) for at, w in
                  enumerate(ranked[:len(own) - need + 1])]
    spark = docs.sparkSession
    prefixes = spark.createDataFrame(index, "word long, template_at int, template_size int, need int, "
                                            "template array<string>, label string")
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ranked = words.withColumn("ranks", F.array_sort(F.transform(
        "words", lambda w: F.element_at(ranks, w).cast("long"))))
    entries = ranked.select("id", "block", "words", F.size("words").alias("size"), F.posexplode(
        F.slice("ranks", F.lit(1), F.size("ranks") - least + 1)).alias("block_at", "word"))
    follow = 1 + F.least(F.col("template_size") - F.col("template_at"), F.col("size") - F.col("block_at")) - 1
    pairs = entries.join(F.broadcast(prefixes), "word").filter((F.col("size") >= F.col("need")) & (follow >= F.col("need")))
    common = F.size(F.array_intersect("words", "template"))
    return (pairs.filter(common >= F.col("need"))
            .select("id", "block", "label", (common / F.col("template_size")).alias("share")).distinct())


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions at which the phrase's words stand one after another."""
    parts = phrase.split()

    def found(at: Column) -> Column:
        test = words[at] == parts[0]
        for i, part in enumerate(parts[1:], 1):
            test = test & F.coalesce(F.get(words, at + i) == part, F.lit(False))
        return test
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of each row.

    Returns the id, ``n_words``, ``n_base`` (places of all :data:`PHRASES`), ``first_word`` and
    ``last_word`` (smallest and largest place, else null), ``base_labels`` and ``labels`` (those of
    templates too; sorted, joined by commas) and ``score``: 1 with a phrase, else the largest share of a
    template held by one window, else 0. A null or blank text has no words and no labels. Rows that repeat
    an id or have none are each labelled by their own text. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    starts = "|".join(p.replace(" ", BETWEEN) for p in PHRASES)
    words = F.when(text.rlike(f"(?i){starts}"), lowered_words(text)).otherwise(F.array().cast("array<string>"))
    places = F.flatten(F.array(*[F.arrays_zip(at.alias("at"), F.array_repeat(F.lit(label), F.size(at)).alias("label"))
                                 for label, at in ((label, phrase_places(F.col("words"), phrase))
                                                   for phrase, label in PHRASES.items())]))
    # A row is named by its id, which may be missing or repeated, and a hash of its text.
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"))
    base = (docs.select(row.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        words.alias("words"))
            .select("id", "n_words", F.when(F.size("words") > 0, places).alias("places")))
    held = template_blocks(docs.select(row.alias("id"), text.alias("text")), "id", "text").groupBy("id").agg(
        F.collect_set("label").alias("held"), F.max("share").alias("share"))
    none = F.array().cast("array<string>")
    own = F.coalesce(F.array_distinct("places.label"), none)
    at = F.col("places.at")
    return base.join(held, "id", "left").select(
        F.col("id.id").alias(id_col), "n_words", F.coalesce(F.size(F.coalesce(at, F.array().cast("array<int>"))), F.lit(0))
        .cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("held", none))), ",").alias("labels"),
        F.when(F.size(own) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all documents."""
    return scan_licenses(load(spark, data_dir, "documents"))
