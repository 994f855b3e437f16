"""Runs of repeated words against a search of every period, on small made-up texts."""

import hashlib
import random
import time

from eventide.llm.periodic_runs import collapse_runs, word_runs


def brute_runs(words):
    """(period, start, end) of every run, by comparing the words at each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((p, a, b) for (a, b), p in found.items()), key=lambda r: (r[1], r[0]))


def random_text(draw, letters):
    """Words drawn from few letters, with loops inside loops."""
    words = [draw.choice(letters) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 4)):
        at = draw.randint(0, len(words))
        loop = words[at:at + draw.randint(1, 12)] or [draw.choice(letters)]
        words[at:at] = loop * draw.randint(2, 7) + loop[:draw.randint(0, len(loop))]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for letters in ("a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"):
        for _ in range(60):
            texts = [random_text(draw, letters) for _ in range(draw.randint(1, 8))]
            expected = {i: runs for i, words in enumerate(texts) if (runs := brute_runs(words))}
            assert word_runs(texts) == expected


def test_long_texts_take_time_in_proportion():
    draw = random.Random(4)
    prose = [f"w{int(draw.paretovariate(0.6))}" for _ in range(100_000)]
    texts = [["ha"] * 100_000, prose, prose[:30_000] * 4, ["a", "b", "a", "b", "b"] * 20_000]
    begin = time.process_time()
    runs = word_runs(texts)
    assert time.process_time() - begin < 60
    assert runs[0] == [(1, 0, 100_000)]
    assert (30_000, 0, 120_000) in runs[2]
    assert runs[3] == [(5, 0, 100_000)]


def test_collapsed_text_and_odd_rows(spark):
    rows = [(1, "we said no no no no no no no and left", 0), (2, None, 0), (3, "", 0), (3, "a b\tc", 0),
            (None, "x y x y\nx y x y x", 0), (4, "la " * 50_000, 0)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, period int")).collect()
    shown = {(r.doc_id, r.collapsed): (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got}
    assert shown == {
        (1, "we said no and left"): (1, 2, 7, 1, 7000), (2, ""): (0, None, None, None, None),
        (3, ""): (0, None, None, None, None), (3, "a b c"): (0, None, None, None, None),
        (None, "x y"): (1, 0, 9, 2, 4500), (4, "la"): (1, 0, 50_000, 1, 50_000_000)}
    first = next(r for r in got if r.doc_id == 1)
    assert first.runs_sha256 == hashlib.sha256(b"2,7,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(first.collapsed.encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(empty).count() == 0
