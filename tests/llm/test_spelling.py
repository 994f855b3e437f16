"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random
from collections import Counter

from eventide.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    draw = random.Random(8)
    letters = "aabcdezéü×"
    words = []
    for _ in range(120):
        word = "".join(draw.choice(letters) for _ in range(draw.randint(4, 9)))
        words += [word] * draw.randint(1, 60)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), draw.choice(letters) + word[at]]) + word[at + 1:]
            words += [word] * draw.randint(1, 20)
    draw.shuffle(words)
    rows = [(i, " 7, ".join(words[i::50]).upper() if i % 2 else "\n".join(words[i::50])) for i in range(50)]
    rows = [(i, t.replace("É", "é").replace("Ü", "ü")) for i, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_variants(words)
    assert len([x for x in expected if x[1]]) > 20
    for symbols in (2, 6):
        got = spelling_variants(docs, symbols=symbols).collect()
        assert len(got) == len(expected)
        assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected


def test_long_chains_and_odd_rows(spark):
    # Made-up words, each one letter from the next and twice as frequent.
    chain = ["abcdefgh"[:i] + "zzzzzzzz"[i:] for i in range(9)]
    rows = [(None, " ".join([w] * 3 * 2 ** i), 1, "x") for i, w in enumerate(chain)]
    rows += [(1, None, 1, None), (1, "", 1, "x"), (2, "q" * 100_000, 1, "x"), (2, "word", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, word string")
    got = {r.word: (r.form, r.root, r.n) for r in spelling_variants(docs).collect()}
    assert got == {w: (chain[i + 1] if i < 8 else None, chain[-1], 3 * 2 ** i) for i, w in enumerate(chain)}
    assert spelling_variants(docs.limit(0)).count() == 0
