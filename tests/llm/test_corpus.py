"""Small made-up texts through every corpus operator, odd rows included."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_equal, drop_low_quality, drop_near_duplicates, mix_documents
from eventide.llm import warc
from eventide.llm.chat import conversation_digests, format_conversations, read_turns
from eventide.llm.exact_dedup import chunk_contents, equal_documents
from eventide.llm.fingerprints import document_fingerprints, likeness
from eventide.llm.licenses import scan_licenses
from eventide.llm.line_templates import drop_boilerplate
from eventide.llm.mixing import mix_sources
from eventide.llm.near_dedup import near_duplicates
from eventide.llm.pieces import PieceCodec, encode_documents
from eventide.llm.quality import score_quality

SCHEMA = "doc_id long, text string, source string, size string, slot int"
ODD = [(1, None, None, "x", 0), (2, "", "a", None, 0), (3, "same text here", "a", "x", 0),
       (3, "same text here", "a", "x", 0), (4, "same text here", "b", "x", 1), (None, "no id", "b", "x", 1),
       (5, "\u00c9t\u00e9 " * 30_000, "b", "x", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def brute_components(texts, size, percent):
    sets = {i: {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} for i, t in texts.items()
            if (w := t.lower().split())}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base, texts = [f"w{i}" for i in range(120)], {}
    for i in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(120)] = f"n{draw.randrange(10_000)}"
        texts[i] = " ".join(words)
    texts |= {150 + i: " ".join(f"w{draw.randrange(500)}" for _ in range(40)) for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert got == brute_components(texts, 3, 85)


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: (r.component_id, r.kept) for r in rows if r.doc_id} == {
        1: (1, True), 2: (2, True), 3: (3, True), 4: (3, False), 5: (5, True)}


def test_near_duplicates_with_repeated_ids_judge_each_text(spark):
    base = [f"w{i}" for i in range(100)]
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(50, 90)]
    # One id stands for a text of the family, another text and none; the family fills more than one block.
    rows = [(i, text) for i, text in enumerate(near)] + [(5, "a text of its own in seven words"), (5, None), (7, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == 0 and r.kept == (r.doc_id == 0) for r in got if r.n_shingles > 50)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.n_shingles < 50} == {
        (5, 4, 5, True), (5, 0, 5, True), (7, 0, 7, True)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(spark, docs, "").collect()), key=str) == sorted(
        [rows[0], *rows[-3:]], key=str)


def test_chunks_join_to_the_text_and_survive_an_edit(spark):
    draw = random.Random(2)
    texts = ["", "\n", "x" * 10_000, "\U0001f600" * 5000, "".join(draw.choices("ab c.\n", k=30_000)),
             "".join(draw.choices("a quick lamb ate it all day, ", k=60_000))]
    rows = spark.createDataFrame([(t,) for t in [*texts, "An insertion. " + texts[-1]]], "text string").select(
        "text", chunk_contents(F.col("text")).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text and len(r.chunks) >= 1 for r in rows)
    assert max(len(c) for r in rows for c in r.chunks) <= 4096
    before, after = set(rows[-2].chunks), set(rows[-1].chunks)
    assert len(before) > 100 and len(before & after) > 0.8 * len(before)


def test_equal_documents_of_odd_rows(odd):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in equal_documents(odd).collect()}
    assert rows == {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), (4, 4, 3, True), (None, None, 1, True),
                    (5, 5, 1, True)}


def test_pipeline_keeps_one_of_repeated_rows_and_all_without_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c")],
                                 "doc_id long, text string")
    rows = [tuple(r) for r in drop_equal(spark, docs, "").collect()]
    assert sorted(rows, key=str) == [(1, "a"), (2, "b"), (None, "c"), (None, "c")]


def test_pipeline_mixes_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "one two"), *[(2, "three four")] * 3, *[(None, "five six")] * 2]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, source string, n_chars long")
    mixed = [(r.doc_id, r.text) for r in mix_documents(spark, docs, "").collect()]
    assert all(rows.count(r) <= mixed.count(r) <= 2 * rows.count(r) for r in rows)
    assert sum(len(text.split()) for _, text in mixed) == 18


def test_mix_counts_each_repeated_empty_row(spark):
    docs = spark.createDataFrame([(1, "", "s")] * 3 + [(2, "one two", "s")], "doc_id long, text string, source string")
    assert mix_sources(docs)[0].filter("id = 1").count() == 2 * 3


def test_pipeline_keeps_columns_of_clashing_names(spark):
    schema = "doc_id long, text string, source string, n_chars long, text_sha256 string, row int, id int, slot int, text_key int"
    docs = spark.createDataFrame([(1, "one two three", "s", 13, "mine", 1, 2, 3, 4),
                                  (1, "four five six", "s", 13, "too", 1, 2, 3, 4)], schema)
    for stage in (drop_equal, drop_near_duplicates, mix_documents):
        rows = stage(spark, docs, "")
        assert rows.columns == docs.columns and set(map(tuple, rows.collect())) >= {tuple(docs.first())}
        assert stage(spark, docs.limit(0), "").count() == 0


def test_pipeline_drops_only_the_bad_one_of_texts_with_one_id(spark, scratch_dir):
    rows = [(i, "BUY NOW!! ### $$$ " if i % 4 == 0 else "A calm line of ordinary prose. ") for i in range(400)]
    spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    extra = [(1000, rows[0][1]), (1000, rows[1][1]), (None, rows[0][1]), (None, rows[1][1])]
    kept = drop_low_quality(spark, spark.createDataFrame(rows + extra, "doc_id long, text string"), scratch_dir)
    assert [tuple(r) for r in kept.filter("doc_id = 1000 or doc_id is null").collect()] == [extra[1], extra[3]]


def test_mix_meets_targets(spark, odd):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int"))
                                   .alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    pieces, targets = mix_sources(docs)
    taken = {r.source_no: r.n for r in pieces.groupBy("source_no").agg(F.sum("taken").alias("n")).collect()}
    for row in targets.collect():
        assert 0 < row.target <= 2 * row.source_size and abs(taken[row.source_no] - row.target) <= 1
    assert pieces.where("taken > size").count() == 0
    assert mix_sources(odd)[0].count() == 2 * len(ODD)


def test_pieces_equal_the_library(odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, draw = PieceCodec(model), random.Random(3)
    parts = ["a", " ", "  ", "th", "\u00e9", "\n", "\0", "\u65e5", "\U0001f600", "</s>", "ing", "x" * 150, "\u2581"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(2000)]
    assert codec.encode(texts) == codec.library.encode(texts)
    rows = encode_documents(odd, model).collect()
    assert len(rows) == len(ODD) and all(r.token_ids[-1] == codec.end_id for r in rows)


def test_chats_are_read_back(spark):
    # Made-up turns whose texts look like the marks.
    turns = [(1, 0, "user", "a <|end|> <\\|x"), (1, 1, "user", None), (1, 2, "assistant", "<"), (1, 3, "assistant", "|b"),
             (2, 0, None, ""), (None, 0, "assistant", "\\<|next|>")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in
            formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [("user", "a <|end|> <\\|x"), ("user", ""), ("assistant", "<"), ("assistant", "|b")],
                    2: [("", "")], None: [("assistant", "\\<|next|>")]}
    loss = {r.conv_id: r.loss_chars for r in conversation_digests(formatted).collect()}
    assert loss == {1: 3, 2: 0, None: 9}


def test_fingerprints_ignore_paragraph_order(spark, odd):
    docs = spark.createDataFrame([(1, "one two three\nfour five"), (2, "four five\none two three"), (3, "other words")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in document_fingerprints(docs).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    pair = document_fingerprints(docs).where("doc_id < 3").agg(F.collect_list("lanes").alias("l"))
    assert pair.select(likeness(F.col("l")[0], F.col("l")[1]).alias("x")).first().x == 1.0
    assert document_fingerprints(odd).count() == len(ODD) - 1


def test_fingerprints_of_very_long_repetitive_texts_are_alike(spark):
    passage = " ".join(f"w{i}" for i in range(100)) + " "
    docs = spark.createDataFrame([(1, passage * 3000), (2, passage * 2250)], "doc_id long, text string")
    pair = document_fingerprints(docs).agg(F.collect_list("lanes").alias("l"))
    assert pair.select(likeness(F.col("l")[0], F.col("l")[1]).alias("x")).first().x > 0.999


def test_wrapped_license_notices(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    docs = spark.createDataFrame([(1, bsd), (2, mit), (3, "word " * 50 + bsd.replace("\n", "\n# ") + " word" * 90)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {1: "bsd", 2: "mit", 3: "bsd"}


def test_license_templates_without_or_with_repeated_ids(spark):
    text = "You may not use this file except in compliance with the License."
    docs = spark.createDataFrame([(None, text), (1, text), (1, "other words"), (None, "no")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.labels) for r in scan_licenses(docs).collect()), key=str) == [
        (1, ""), (1, "apache"), (None, ""), (None, "apache")]


def test_licenses(spark, odd):
    docs = spark.createDataFrame([
        (1, "x MIT  License, mit-license"), (2, "You may not use this file, except in compliance with the License!"),
        (3, "a permit license")], "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (5, 2, 1, 3, "mit")
    assert (rows[2].base_labels, rows[2].labels) == ("", "apache") and rows[3].score == 0
    assert scan_licenses(odd).count() == len(ODD)


def test_boilerplate_lines_go(spark, odd):
    docs = spark.createDataFrame([(i, f"own text {i * 7}\nPage {i} of the public site archive") for i in range(9)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert rows[0].count("\n") == 1 and all(rows[i] == f"own text {i * 7}" for i in range(1, 9))
    assert drop_boilerplate(odd).count() == len(ODD)


def test_boilerplate_lines_with_changed_words_go(spark):
    passage = [f"w{chr(97 + i)}" for i in range(20)]
    # Made-up documents: each changes another word of one passage, so no two hold the same line.
    docs = spark.createDataFrame([(i, " ".join([*passage[:i + 4], "changed", *passage[i + 5:]])) for i in range(9)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in drop_boilerplate(docs).collect()} == {0: 0} | dict.fromkeys(range(1, 9), 1)


def test_other_lines_of_the_same_runs_hide_no_template(spark):
    # Made-up lines: a passage with one word changed in each of 10 documents, and 40 others that share word pairs
    # with it and are held more often.
    passage = [f"w{chr(97 + i)}" for i in range(20)]
    changed = [(i, " ".join([*passage[:i + 4], "changed", *passage[i + 5:]])) for i in range(10)]
    others = []
    for i in range(40):
        noise = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j)}" for j in range(20)]
        at = 3 + 2 * (i % 8)
        line = " ".join([*passage[:3], *noise[3:at], *passage[at:at + 4], *noise[at + 4:]])
        others += [(100 + 4 * i + k, line) for k in range(4)]
    for rows in (changed, changed + others):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {r.doc_id for r in drop_boilerplate(docs).where("n_dropped > 0").collect()} == set(range(1, 10))


def test_lines_that_share_only_their_opening_stay(spark):
    ends = ["red", "green", "blue", "old", "new", "far"]
    docs = spark.createDataFrame(
        [(i, f"it was a {end}\nit was a {end} {end}s") for i, end in enumerate(ends)]
        + [(10, "\n".join(f"page {i} of this site" for i in range(9)))], "doc_id long, text string")
    assert drop_boilerplate(docs).where("n_dropped > 0").count() == 0


def test_archives_are_read_back(spark, scratch_dir):
    page = "<p>" + "x" * 200
    pages = spark.createDataFrame([(1, "http://a.example.com/x", page), (2, "http://b.example.com/", page),
                                   (3, None, None), (4, "http://a.example.com/y", "short")],
                                  "page_id long, url string, html string")
    index = warc.index_captures(warc.write_archives(pages, scratch_dir))
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(index).collect()}
    assert rows == {1: (203, "response", None), 2: (203, "revisit", 1), 3: (0, "response", None), 4: (5, "response", None)}
    assert [body for _, body in warc.lookup(index, "http://a.example.com/x")] == [page.encode()]


def test_quality_tells_shouting_from_prose(spark, odd):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.lit("BUY NOW!! ### $$$ "))
                                   .otherwise("A calm line of ordinary prose. ").alias("text"))
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    wrong = score_quality(docs, labels).where("predicted != cast(doc_id % 4 != 0 as int)")
    assert wrong.count() == 0
    assert score_quality(odd, labels).count() == len(ODD)


@pytest.mark.parametrize("job", [near_duplicates, equal_documents, scan_licenses, drop_boilerplate,
                                 document_fingerprints, lambda d: mix_sources(d)[0]])
def test_empty_tables(odd, job):
    assert job(odd.limit(0)).count() == 0
