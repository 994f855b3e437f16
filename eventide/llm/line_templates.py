"""Boilerplate lines found as recurring templates, as log parsers find message types.

A tree of fixed depth sorts all lines: first by word count, then by their leading words, with words that
hold digits taken as fields. Within a leaf a line matches a template if enough of the words after the leading
ones are equal at their places; fields never count as equal. Templates are the most held lines among those that
share a run of words, and after them every line that matches none of these. A template whose matching lines at
least so many documents hold is boilerplate: one document keeps its line, the others lose it.

Two lines that match differ in few places, so if both are cut into more runs than that, one run is equal. Only
lines that share a run are compared. Large families of lines are settled by the run's most held lines, so that
few lines are left to be compared with all others of their runs. Lines that differ in fields alone are counted
once and carried as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import load

FIELD = "<*>"
WITH_DIGITS = "(?<![^ \\n])[^ \\n0-9]*+[0-9][^ \\n]*+"
#: Lines of each shared run that the others are compared with first.
LEADERS = 8


def _lines(text: Column) -> Column:
    """A text's lines with fields for the words that hold digits."""
    return F.split(F.regexp_replace(text, WITH_DIGITS, FIELD), "\n")


def _runs(least_constant: float) -> Column:
    """Keys of the runs that ``words`` is cut into, one more than the places in which a match may differ."""
    n = F.size("words").cast("long")
    runs = n - F.ceil(n * least_constant - 1e-9) + 1

    def key(i: Column) -> Column:
        start, end = F.floor(i * n / runs), F.floor((i + 1) * n / runs)
        run = F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
        return F.when(~F.array_contains(run, FIELD), F.xxhash64("leaf", i, run))
    return F.array_compact(F.transform(F.sequence(F.lit(0).cast("long"), runs - 1), key))


def placed_lines(docs: DataFrame, id_col: str, text_col: str, leading: int, least_words: int) -> DataFrame:
    """``id``, ``doc`` (a key of the document, also without an id), ``leaf``, ``line_key`` and ``line`` of each
    distinct line of a text that is long enough for a template."""
    text = F.col(text_col).cast("string")
    doc = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    lines = docs.select(F.col(id_col).alias("id"), doc.alias("doc"),
                        F.explode(F.array_distinct(_lines(text))).alias("line"))
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("n_words", n_words).filter(F.col("n_words") >= max(least_words, leading + 1)).select(
        "id", "doc", F.xxhash64("n_words", F.substring_index("line", " ", leading)).alias("leaf"),
        F.xxhash64("line").alias("line_key"), "line")


def _matches(pairs: DataFrame, distinct: DataFrame, least_constant: float, name: str) -> DataFrame:
    """Those of ``pairs`` (``line_key``, ``template``) that agree in enough places, with the line's counts."""
    equal = F.size(F.filter(F.zip_with("words", "template_words", lambda a, b: (a == b) & (a != FIELD)), lambda x: x))
    return stored(
        pairs.distinct().join(distinct.select("line_key", "n_docs", "first_id", "words"), "line_key")
        .join(distinct.select(F.col("line_key").alias("template"), F.col("words").alias("template_words")), "template")
        .filter(equal >= F.ceil(F.size("words") * least_constant - 1e-9))
        .select("line_key", "template", "n_docs", "first_id"), name)


def _held(matches: DataFrame, placed: DataFrame, least_docs: int) -> DataFrame:
    """``template`` and ``n_docs`` of the templates whose lines enough documents hold."""
    enough = matches.groupBy("template").agg(F.sum("n_docs").alias("n")).filter(F.col("n") >= least_docs)
    likely = matches.join(enough.select("template"), "template").select("line_key", "template")
    return (placed.select("doc", "line_key").join(likely, "line_key").select("template", "doc").distinct()
            .groupBy("template").agg(F.count(F.lit(1)).alias("n_docs")).filter(F.col("n_docs") >= least_docs))


def recurring_lines(placed: DataFrame, least_docs: int, leading: int, least_constant: float) -> DataFrame:
    """``line_key``, ``template`` (the key of its line), ``n_docs`` and ``first_id`` of each line of a recurring
    template among :func:`placed_lines`."""
    leaves = (placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_docs)
              .select("leaf"))
    distinct = stored(placed.select("leaf", "line", "id").join(leaves, "leaf").groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min("id").alias("first_id"))
        .select("leaf", F.xxhash64("line").alias("line_key"), "n_docs", "first_id",
                F.expr(f"slice(split(line, ' '), {leading + 1}, length(line) + 1)").alias("words")), "distinct-lines")
    runs = stored(distinct.select("line_key", "n_docs", F.explode(_runs(least_constant)).alias("run")), "line-runs")
    most_held = Window.partitionBy("run").orderBy(F.desc("n_docs"), "line_key")
    leaders = runs.withColumn("rank", F.row_number().over(most_held)).filter(F.col("rank") <= LEADERS).select(
        "run", F.col("line_key").alias("template"))
    matches = _matches(runs.select("run", "line_key").join(leaders, "run").select("line_key", "template"),
                       distinct, least_constant, "line-matches")
    best = matches.join(_held(matches, placed, least_docs).withColumnRenamed("n_docs", "n"), "template").groupBy(
        "line_key").agg(F.max(F.struct("n", "template")).alias("best"), F.min("first_id").alias("first_id"))
    best = stored(best.select("line_key", F.col("best.n").alias("n_docs"), "best.template", "first_id"), "boilerplate")
    firsts = best.groupBy("template").agg(F.min("first_id").alias("first_id"))
    led = best.drop("first_id").join(firsts, "template").select("line_key", "template", "n_docs", "first_id")

    # Lines without a leader are templates of their own and meet every line that shares a run with them. Only those
    # whose runs enough documents hold can recur.
    open_runs = runs.join(best.select("line_key"), "line_key", "left_anti")
    in_run = runs.groupBy("run").agg(F.sum("n_docs").alias("in_run"))
    able = (open_runs.join(in_run, "run").groupBy("line_key").agg(F.sum("in_run").alias("n"))
            .filter(F.col("n") >= least_docs).select("line_key"))
    alone = open_runs.join(able, "line_key").select("run", F.col("line_key").alias("template"))
    own = _matches(alone.join(runs.select("run", "line_key"), "run").select("line_key", "template"),
                   distinct, least_constant, "own-matches")
    first_of = own.groupBy("template").agg(F.min("first_id").alias("first_id"))
    own_lines = _held(own, placed, least_docs).join(first_of, "template").select(
        F.col("template").alias("line_key"), "template", "n_docs", "first_id")
    return led.unionByName(own_lines)


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 5,
                     leading: int = 3, least_words: int = 4, least_constant: float = 0.6) -> DataFrame:
    """Each text without the lines of templates that at least ``least_docs`` documents hold.

    The document with a template's smallest id keeps its lines. Lines of fewer than ``least_words`` words
    always stay. A line belongs to a template if at least ``least_constant`` of its words after the ``leading``
    ones are the template's; of several templates it takes the one that most documents hold.

    Returns the id, ``text``, ``n_lines``, ``n_dropped`` and ``dropped_chars``. A null text stays null and
    has no lines. Rows that repeat an id are cleaned alike; rows without an id stay as they are. An empty
    table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    placed = stored(placed_lines(docs, id_col, text_col, leading, least_words), "lines")
    boilerplate = recurring_lines(placed, least_docs, leading, least_constant).select("line_key", "first_id")
    dropped = (placed.select("id", "line_key").join(boilerplate, "line_key").filter("id != first_id").groupBy("id")
               .agg(F.collect_set("line_key").alias("keys")))
    kept_lines = F.filter(F.split("before", "\n"), lambda line: ~F.array_contains(
        "keys", F.xxhash64(F.regexp_replace(line, WITH_DIGITS, FIELD))))
    cleaned = docs.select(F.col(id_col).alias("id"), text.alias("before")).join(dropped, "id", "left").withColumn(
        "kept", F.when(F.col("keys").isNotNull(), kept_lines)).withColumn(
        "after", F.when(F.col("keys").isNull(), F.col("before")).otherwise(F.array_join("kept", "\n")))
    n_lines = F.coalesce(F.size(F.split("before", "\n")), F.lit(0))
    return cleaned.select(
        F.col("id").alias(id_col), F.col("after").alias("text"), n_lines.alias("n_lines"),
        F.when(F.col("keys").isNull(), 0).otherwise(n_lines - F.size("kept")).alias("n_dropped"),
        F.coalesce(F.length("before") - F.length("after"), F.lit(0)).alias("dropped_chars"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without boilerplate lines."""
    return drop_boilerplate(load(spark, data_dir, "documents"))
