"""Near-duplicate documents: MinHash bands, verified links, connected components.

1. Each text becomes the set of its distinct word shingles. From 128 universal hash
   minima of the set come band keys and a signature of four bits per minimum.
2. Texts with equal sets are one node from here on, so thousands of copies cost no more
   than one.
3. In each band's bucket every node is paired with the bucket's smallest id. Pairs whose
   signatures and set sizes allow the similarity are confirmed on the full sets.
4. Links make components (:mod:`eventide.llm.components`). Only where a bucket still
   spans several components are its nodes compared across them. Nodes of small buckets are
   paired, on signatures first. A larger bucket is cut into blocks, and a task compares two
   blocks on their full sets and passes on only links that join components. So pairs never
   grow with the square of a bucket, and a link that the smallest ids did not show is found.

Bands are as wide as keeps the chance of missing a pair at the threshold below one in a
million. Spark shuffles texts once per confirmation and otherwise only keys and signatures.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored
from eventide.llm.words import WordHasher, mixed, shingle_set, shingles
from eventide.sources.tables import load

MINIMA = 128
LANES = 16  # signature lanes of four bits in one long
MISS = 1e-6
PAIRED_NODES = 32  # buckets up to this size are paired, larger ones are compared in blocks
BLOCK_NODES = 300


def band_rows(percent: int) -> int:
    """The most minima per band that still miss a pair at the threshold less than once in a million."""
    share = percent / 100
    fit = [r for r in range(1, 17) if (1 - share ** r) ** (MINIMA // r) <= MISS]
    return max(fit, default=1)


def least_agreement(percent: int) -> int:
    """Signature lanes that a pair at the threshold shares in all but about one in 10 million cases."""
    chance = percent / 100 + (1 - percent / 100) / 16
    return math.floor(MINIMA * chance - 5.5 * math.sqrt(MINIMA * chance * (1 - chance)))


class Sketcher:
    """Sketches Arrow batches of (id, text): set size, set key, signature, band keys."""

    def __init__(self, shingle_words: int, rows: int) -> None:
        self.shingle_words, self.rows = shingle_words, rows

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        draws = mixed(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        times, plus = draws[:MINIMA, None] | np.uint64(1), draws[MINIMA:, None]
        bands = MINIMA // self.rows
        for batch in batches:
            words, first, _ = hasher.hashes(batch.column(1))
            runs = shingles(words, self.shingle_words)
            n = batch.num_rows
            sizes, keys = np.zeros(n, dtype=np.int64), []
            least = np.full((n, MINIMA), np.iinfo(np.uint64).max, dtype=np.uint64)
            for i in range(n):
                own = shingle_set(words[first[i]:first[i + 1]], self.shingle_words,
                                  runs[first[i]:max(first[i], first[i + 1] - self.shingle_words + 1)])
                sizes[i] = len(own)
                keys.append(hashlib.blake2b(own, digest_size=16).digest())
                for at in range(0, len(own), 512):
                    np.minimum(least[i], (times * own[at:at + 512] + plus).min(axis=1), out=least[i])
            band = np.arange(bands, dtype=np.uint64)
            for j in range(self.rows):
                band = mixed(band * np.uint64(31) + least[:, j:bands * self.rows:self.rows])
            lanes = (mixed(least) & np.uint64(15)).reshape(n, -1, LANES)
            packed = (lanes << (np.arange(LANES, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(keys, pa.binary()),
                 _lists(packed), _lists(band)],
                names=["id", "n_shingles", "set_key", "signature", "bands"])


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width),
                                    pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


class Confirmer:
    """Keeps the pairs (a, b, text_a, text_b) whose full sets reach the similarity."""

    def __init__(self, shingle_words: int, percent: int) -> None:
        self.shingle_words, self.percent = shingle_words, percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, held_set = WordHasher(), None, None
        for batch in batches:
            words, first, _ = hasher.hashes(batch.column(3))
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                one = batch.column(2)[i]
                if held is None or not one.equals(held):
                    text, edges, _ = hasher.hashes(batch.column(2).slice(i, 1))
                    held, held_set = one, shingle_set(text[edges[0]:edges[1]], self.shingle_words)
                other = shingle_set(words[first[i]:first[i + 1]], self.shingle_words)
                both = len(held_set) + len(other)
                union = len(np.union1d(held_set, other))
                keep[i] = union > 0 and 100 * (both - union) >= self.percent * union
            yield batch.select([0, 1]).filter(pa.array(keep))


class BlockComparer:
    """Links between different components among the rows (id, component, block, text) of two blocks."""

    def __init__(self, shingle_words: int, percent: int) -> None:
        self.shingle_words, self.percent = shingle_words, percent

    def __call__(self, rows: pa.Table) -> pa.Table:
        words, first, _ = WordHasher().hashes(rows.column("text"))
        sets = [shingle_set(words[a:b], self.shingle_words) for a, b in zip(first, first[1:], strict=False)]
        sizes = np.array([len(x) for x in sets])
        begins = np.cumsum(sizes) - sizes
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        component = rows.column("component").to_numpy().copy()
        block = rows.column("block").to_numpy()
        apart = block.min() != block.max()
        links = []
        for i in range(len(sets)):
            if apart and block[i] != block.min():
                continue
            other = (component != component[i]) & ((block != block[i]) | ~apart)
            if not other.any():
                continue
            own = np.zeros(len(distinct), dtype=np.int64)
            own[places[begins[i]:begins[i] + sizes[i]]] = 1
            common = np.add.reduceat(own[places], begins)
            other &= 100 * common >= self.percent * (sizes + sizes[i] - common)
            while other.any():
                j = int(np.argmax(other))
                links.append((i, j))
                component[component == component[j]] = component[i]
                other &= component != component[i]
        ids = rows.column("id")
        a, b = (pa.array([x[side] for x in links], pa.int64()) for side in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})


def _agreement(one: str, other: str) -> Column:
    """Lanes in which two signatures (arrays of longs) agree."""
    def differing(i: int) -> Column:
        x = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return F.lit(MINIMA) - reduce(lambda a, b: a + b, map(differing, range(MINIMA // LANES)))


def _alike(percent: int) -> Column:
    """Whether set sizes and signatures leave room for the similarity."""
    sizes = (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    return sizes & (_agreement("a_signature", "b_signature") >= least_agreement(percent))


def _side(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.select(F.col("id").alias(side), F.col("n_shingles").alias(f"{side}_n"),
                        F.col("signature").alias(f"{side}_signature"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near duplicates for each row of ``docs``.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. Returns the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links), ``kept`` (it is the row that its
    component is named after) and ``text_key`` (a hash of the text, which with the id names a row).

    A null or blank text has an empty set and is linked with nothing. Rows that repeat an id
    are each placed by their own text, as id and text key together are a node. Rows that repeat
    both share one fate. A row without an id is kept and gets the component of equal texts, if
    any. Other columns are ignored. An empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key")).alias("id"),
                        text.alias("text"))
    id_type = dict(texts.dtypes)["id"]
    sketches = stored(texts.mapInArrow(
        Sketcher(shingle_words, band_rows(percent)),
        f"id {id_type}, n_shingles long, set_key binary, signature array<long>, bands array<long>"),
        "sketches")
    linkable = sketches.filter("n_shingles > 0")
    firsts = stored(linkable.filter("id.id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("first_id")), "set-firsts")
    nodes = linkable.dropDuplicates(["id"]).join(firsts.withColumnRenamed("first_id", "id"), ["set_key", "id"])
    buckets = nodes.select("id", F.explode("bands").alias("band"))
    crowded = (buckets.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last"))
               .filter("a < last").select("band", "a"))
    shared = stored(buckets.join(crowded, "band"), "buckets")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        with_a = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return stored(with_a.select("a", "b", "text_a", "text_b").mapInArrow(
            Confirmer(shingle_words, percent), f"a {id_type}, b {id_type}"), name)

    pairs = (shared.filter("a < id").select("a", F.col("id").alias("b")).distinct()
             .join(_side(nodes, "a"), "a").join(_side(nodes, "b"), "b")
             .filter(_alike(percent)).select("a", "b").distinct())
    links = confirmed(stored(pairs, "pairs"), "links")
    groups = connected_components(links)

    placed = shared.select("band", "id").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    split = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("n_nodes"))
             .filter("low < high").select("band", "n_nodes"))
    placed = stored(placed.join(split, "band"), "split-buckets")
    blocks = F.ceil(F.col("n_nodes") / BLOCK_NODES)
    large = (placed.filter(F.col("n_nodes") > PAIRED_NODES)
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .join(texts, "id")
             .select("id", "component", "block", "text", "band", F.least("block", "beside").alias("low"),
                     F.greatest("block", "beside").alias("high")))
    compare = BlockComparer(shingle_words, percent)
    joining = stored(large.groupBy("band", "low", "high").applyInArrow(
        lambda rows: compare(rows), f"a {id_type}, b {id_type}"), "links-in-blocks")
    placed = placed.filter(F.col("n_nodes") <= PAIRED_NODES).join(
        nodes.select("id", "n_shingles", "signature"), "id")
    one = placed.select(
        "band", F.col("component").alias("a_component"), F.col("id").alias("a"),
        F.col("n_shingles").alias("a_n"), F.col("signature").alias("a_signature"))
    other = placed.select(
        "band", F.col("component").alias("b_component"), F.col("id").alias("b"),
        F.col("n_shingles").alias("b_n"), F.col("signature").alias("b_signature"))
    across = one.join(other, (one["band"] == other["band"]) & (F.col("a_component") < F.col("b_component"))
                      & _alike(percent)).select("a", "b").distinct()
    more = confirmed(stored(across, "pairs-across"), "links-across")
    stars = groups.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(stars.unionByName(more).unionByName(joining))

    roots = firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("root"))
    component = F.coalesce("root", "id")
    return (sketches.select("id", "n_shingles", "set_key").join(roots, "set_key", "left")
            .select(F.col("id.id").alias(id_col), "n_shingles", component["id"].alias("component_id"),
                    (F.col("id.id").isNull() | (F.col("id") == component)).alias("kept"),
                    F.col("id.text_key").alias("text_key")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, percent=85)
