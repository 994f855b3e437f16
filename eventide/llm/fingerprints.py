"""Document fingerprints that add up: a text's is the sum of its paragraphs'.

Each paragraph (line) is hashed to a wide vector, and the vectors are summed modulo powers of two. So
the order of paragraphs doesn't matter, and inserting or deleting one adds or subtracts its vector. A
fingerprint has two parts:

* ``exact``: 16 lanes of 32 bits hashed from the whole paragraph. They tell texts apart.
* ``lanes``: 48 counters hashed from the paragraph's neighbouring words. Each word pair adds 0 or 1 to
  a counter, so two texts' counters differ as much as their word pairs do. They give a likeness.

Everything is written with DataFrame functions; a text is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF = 1 << 32
#: One bit in each of two 32-bit counters of a long, wide enough for the word pairs of any text.
COUNTERS = 0x0000000100000001
SHIFTS = 24


def _exact(text: Column) -> Column:
    """Sum of the paragraphs' hashed lanes modulo 2**32, as 128 hexadecimal digits."""
    def vector(paragraph: Column) -> Column:
        hashes = [F.xxhash64(F.lit(i), paragraph) for i in range(8)]
        return F.array(*[lane for h in hashes for lane in (
            h.bitwiseAND(F.lit(HALF - 1)), F.shiftrightunsigned(h, 32))])
    total = F.aggregate(F.transform(F.split(text, "\n"), vector), F.array_repeat(F.lit(0).cast("long"), 16),
                        lambda a, b: F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(HALF - 1))))
    return F.array_join(F.transform(total, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _word_pairs(text: Column) -> Column:
    """Neighbouring words of each paragraph; a paragraph's last word is paired with nothing."""
    def pairs(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("next"))
    return F.flatten(F.transform(F.split(text, "\n"), pairs))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          others: Sequence[str] = ()) -> DataFrame:
    """Fingerprint of each whole text.

    Returns the id, the columns ``others``, ``n_chars`` (code points), ``text_sha256``, ``fingerprint``
    (hexadecimal: exact part, then counters) and ``lanes`` (the counters, centred on zero) for
    :func:`likeness`. A null text counts as empty. Rows that repeat id, text and ``others`` give one
    row. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = [F.col(id_col).alias("id"), *(F.col(c).alias(f"with_{c}") for c in others)]
    names = ["id", *(f"with_{c}" for c in others), "n_chars", "text_sha256", "exact"]
    whole = docs.select(*keys, F.length(text).cast("long").alias("n_chars"),
                        F.unhex(F.sha2(text, 256)).alias("text_sha256"),
                        F.unhex(_exact(text)).alias("exact"), _word_pairs(text).alias("pairs"))
    # The list is never empty; the outer form keeps Spark from building it once more to test that.
    pairs = whole.select(*names, F.posexplode_outer("pairs").alias("at", "pair"))
    hashed = pairs.select(*names, "at", F.xxhash64("pair.word", "pair.next").alias("hash"))
    sums = [F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(COUNTERS))).alias(f"sum_{i}") for i in range(SHIFTS)]
    summed = hashed.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("at") == 0).alias("rows"), *sums)
    packed = F.array(*[F.expr(f"sum_{i} div rows") for i in range(SHIFTS)])
    n = F.expr("n div rows")
    counters = F.flatten(F.transform(packed, lambda x: F.array(*[
        F.shiftrightunsigned(x, 32 * j).bitwiseAND(F.lit(HALF - 1)) for j in range(2)])))
    centred = F.transform(counters, lambda x: 2 * x - n)
    digits = F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    return summed.select(F.col("id").alias(id_col), *(F.col(f"with_{c}").alias(c) for c in others), "n_chars",
                         F.lower(F.hex("text_sha256")).alias("text_sha256"),
                         F.concat(F.hex("exact"), digits).alias("fingerprint"),
                         centred.cast("array<int>").alias("lanes"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' word-pair counts from their ``lanes``, from 0 to 1."""
    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(product(one, one) * product(other, other))
    cosine = F.when(norm > 0, product(one, other) / norm).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(reduce(F.greatest, [F.lit(0.0), F.least(cosine, F.lit(1.0))]))
