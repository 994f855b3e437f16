"""Packing checked on its own laws, with token ids from the library."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import GROUPS, ByteBpeEncoder, best_fit, configurations, pack_documents, planned_places


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache
def library(path):
    return Tokenizer.from_file(path)


def whole_ids(path, text):
    return library(path).encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library(tokenizer):
    encoder, draw = ByteBpeEncoder(tokenizer), random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "a", "don't", "It's", "42", "...", "été",
             "漢字", "\U0001f600", "'s", "<|endoftext|>", "‍", "x" * 30]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == whole_ids(tokenizer, text), repr(text)


def check(rows, texts, tokenizer, capacity):
    """Every token of every text is in exactly one place, and no sequence has gaps or overlaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids, at = [*whole_ids(tokenizer, text or ""), 2], 0
        for i, r in enumerate(sorted(by_doc.pop(doc), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (i == 0 or r.length == capacity)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert not by_doc
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_documents_fill_sequences(spark, tokenizer):
    draw = random.Random(6)
    texts = {i: " ".join(draw.choice(["the", "tree", "of", "sequences"]) for _ in range(int(draw.paretovariate(0.7)) % 300))
             for i in range(600)}
    texts |= {600: None, 601: "", 602: "word " * 5000}
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, length long, rank string")
    rows = pack_documents(docs, tokenizer, capacity=64).collect()
    used = check(rows, texts, tokenizer, 64)
    assert used <= 1.01 * sum(r.length for r in rows) / 64 + 1


def test_repeated_rows_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, "same text")] * 40 + [(None, "no id"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer, capacity=16).collect()
    assert len(rows) == 42
    per_sequence = Counter()
    for r in rows:
        per_sequence[r.sequence_id] += r.length
    assert max(per_sequence.values()) <= 16 and len(per_sequence) <= 9
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_plan_holds_every_piece_once_at_any_scale():
    draw = random.Random(7)
    for scale in (1, 1000):
        counts = {length: scale * draw.randint(0, 9) for length in range(1, 257)}
        counts = {length: n for length, n in counts.items() if n}
        total = sum(length * n for length, n in counts.items())
        places, sequences = planned_places(counts, 256, GROUPS)
        seen = defaultdict(set)
        used = np.zeros(sequences, dtype=int)
        for length, low, high, shift, n, first in places:
            ranks = np.arange(low, high)
            assert seen[length].isdisjoint(ranks.tolist())
            seen[length].update(ranks.tolist())
            np.add.at(used, first + (ranks + shift) % n, length)
        assert used.max() <= 256
        left = {x: n - len(seen[x]) for x, n in counts.items() if n > len(seen[x])}
        fills = best_fit(left, dict(Counter((256 - used[used < 256]).tolist())), 256)
        for length, n in left.items():
            assert sum(times * held.get(length, 0) for _, times, held in fills) == n
        assert all(sum(x * k for x, k in held.items()) <= room for room, _, held in fills)
        new = sum(n for room, n, _ in fills if room == 256)
        assert sequences + new <= 1.015 * total / 256 + 1


def test_configurations_reach_the_optimum():
    # Two of 50 and one of 28, or one of 50 and two of 36: the only ways to fill 128 and 122 of 128.
    plan = configurations([50, 36, 28], [300, 200, 100], 128)
    assert sum(n for _, n in plan) == 200
