"""Spelling variants: which words of a corpus are a slip away from a more frequent one.

Comparing all words with each other is out of reach, and listing all strings one edit away over the full
alphabet makes hundreds per word. A reduced alphabet keeps the lists short:

1. Every letter is hashed to one of a few symbols, which turns words into reduced words. Words one edit apart
   have reduced words at most one edit apart, as a letter's symbol doesn't depend on its place.
2. The full one-edit neighbourhood of each reduced word is generated and joined with the reduced vocabulary.
3. Words whose reduced words met are compared letter by letter.

Each word then takes its most frequent neighbour as its form, if that is frequent enough, and following forms
leads to its root. Everything is written with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
LETTERS = SMALL + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "0123456789"


def word_counts(docs: DataFrame, text_col: str, least_chars: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough."""
    words = F.regexp_extract_all(F.translate(F.col(text_col).cast("string"), CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).filter(F.length("word") >= least_chars)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))


def reduced(word: Column, symbols: int) -> Column:
    """The word with each letter replaced by its symbol; the letters are dealt to the symbols in turn."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[i % symbols] for i in range(len(LETTERS))))


def neighbourhood(symbols: int) -> Column:
    """Keys of ``reduced`` with the symbol at place ``at`` deleted, replaced or preceded by another.

    Places go to one behind the end, where only insertions are new. Over all places every word one edit away
    comes once, as changes within a row of equal symbols count at its first place; the word itself comes first.
    """
    word, at, rest = F.col("reduced"), F.col("at"), F.length("reduced")
    own, last = F.substring(word, at, F.lit(1)), F.when(at > 1, F.substring(word, at - 1, F.lit(1))).otherwise("")
    before, here, after = F.substring(word, F.lit(1), at - 1), F.substring(word, at, rest), F.substring(word, at + 1, rest)
    edits = [F.when(at == 1, F.xxhash64(word)), F.when((at <= rest) & (own != last), F.xxhash64(F.concat(before, after)))]
    for symbol in map(F.lit, SYMBOLS[:symbols]):
        edits.append(F.when((at <= rest) & (own != symbol), F.xxhash64(F.concat(before, symbol, after))))
        edits.append(F.when(last != symbol, F.xxhash64(F.concat(before, symbol, here))))
    return F.array_compact(F.array(*edits))


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all pairs of words (``word``, ``n``) exactly one edit apart."""
    coded = stored(words.withColumn("reduced", reduced(F.col("word"), symbols))
                   .withColumn("key", F.xxhash64("reduced")), "reduced-words")
    vocabulary = coded.select("key", "reduced").distinct()
    # Each reduced word makes about a hundred rows, so few megabytes are worth many tasks.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = vocabulary.repartition(tasks, "key").select("key", "reduced", F.explode(
        F.sequence(F.lit(1), F.length("reduced") + 1)).alias("at")).select(
        "key", F.explode(neighbourhood(symbols)).alias("near_key"))
    met = around.join(vocabulary.select(F.col("key").alias("near_key")), "near_key")
    pairs = (met.join(coded.select("key", "word"), "key")
             .join(coded.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n")),
                   "near_key"))
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word with a form: where following forms ends.

    Each pass doubles the steps taken, and a form is more frequent than its word by a factor, so few passes do.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if further.filter("moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_chars: int = 5, least_count: int = 3,
                      least_ratio: float = 2, symbols: int = 6) -> DataFrame:
    """The words of all texts with the more frequent word that each is probably a variant of.

    Words are runs of the letters a to z and U+00C0 to U+00FF, with A to Z lower-cased. Two words are near if
    they differ by one inserted, deleted or replaced character. Returns ``word``, ``form`` (its most frequent
    near word, the first by code points on a tie, if at least ``least_ratio`` times as frequent; else null),
    ``root`` (from the word, forms followed to the last), ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n``.

    Null and empty texts have no words. Every row counts, repeated or not. Other columns are ignored. An empty
    table gives an empty result.
    """
    words = stored(word_counts(docs, text_col, least_chars, least_count), "vocabulary")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    chosen = F.when(-F.col("best.col1") >= least_ratio * F.col("n"), F.col("best"))
    near = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("best")).select(
        "word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")), "near-words")
    ends = roots(near.filter(F.col("form").isNotNull()))
    return near.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
