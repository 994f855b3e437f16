"""Equal documents, found by comparing recipes of content-defined chunks.

1. Each text is cut into chunks where its own content says so: after a line break, after a rare
   sequence of letters, or after 4,096 characters without either. So equal texts are cut equally,
   an edit changes only the chunks that it touches, and no chunk is long.
2. Chunks are deduplicated by a 64-bit key. A second, independent hash and the length verify
   that a key stands for one content; a key that does not is replaced by a longer identifier.
3. A text's recipe is the ordered list of its chunk identifiers. Texts are equal when their
   recipes are. Only identifiers are shuffled: a long document itself is never moved.

Everything is written with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import load


#: Where a chunk ends: at a line break or an ideographic full stop, or one letter into a word that
#: follows certain word endings, which happens every few hundred characters.
BOUNDARY = "[\\n\u3002]|[aiqy][dlt][^a-z][a-m]"
CHUNK = f"(?s).{{0,4092}}?(?:{BOUNDARY})|.{{1,4096}}"


def chunk_contents(text: Column) -> Column:
    """A text's chunks in order, which joined are the text; an empty text is one empty chunk."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The recipe of each text: ``id``, ``text_sha256``, ``n_rows`` (how many rows repeat this id
    and text) and ``recipe``, the ordered list of verified chunk identifiers."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    prints = F.transform(chunk_contents(text), lambda c: F.struct(
        F.xxhash64(c).alias("key"), F.xxhash64(F.length(c), c).alias("proof")))
    printed = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"), prints.alias("prints"))
    chunks = stored(printed.select("id", "text_sha256", F.posexplode("prints").alias("at", "chunk"))
                    .select("id", "text_sha256", "at", "chunk.*"), "chunks")
    clashes = (chunks.groupBy("key").agg(F.min("proof").alias("one"), F.max("proof").alias("other"))
               .filter("one != other").select("key", F.lit(True).alias("clash")))
    identifier = F.concat(F.hex("key"), F.when(F.col("clash"), F.hex("proof")).otherwise(""))
    in_order = F.array_sort(F.collect_set(F.struct("at", identifier.alias("chunk"))))
    return (chunks.join(clashes, "key", "left").groupBy("id", "text_sha256")
            .agg(in_order.alias("list"), F.count_if(F.col("at") == 0).alias("n_rows"))
            .select("id", "text_sha256", "n_rows", F.col("list.chunk").alias("recipe")))


def equal_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of equal texts for each row of ``docs``; the largest id of a group stays.

    Returns the id, ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256``. Texts are compared unchanged; a null text counts as empty. Rows that repeat
    both id and text share one fate. In a group where no row has an id all rows are kept;
    otherwise rows without an id are dropped. An empty table gives an empty result.
    """
    recipes = stored(chunk_recipes(docs, id_col, text_col), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max("id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull())
    return (recipes.join(groups, "recipe")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
            .select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"),
                    "text_sha256"))


def equal_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return equal_documents(load(spark, data_dir, "documents"))
