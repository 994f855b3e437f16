"""Documents packed into training sequences of a fixed token capacity, with little padding.

Packing is planned on counts of lengths, so the plan is as small as the capacity whatever the corpus:

1. Large pieces are sorted by length and cut into groups of equal cardinality; a group's lengths are
   rounded up to its longest (linear grouping).
2. With so few sizes, a linear program over configurations (which sizes share a sequence) is solved by
   column generation. Its whole parts say how many sequences use which configuration.
3. The actual pieces take the places of their group, so every sequence has at least the planned room.
4. What is left over, small pieces most of all, goes where it fits best: to the sequence with the
   least room that still holds it, longest pieces first, and to new sequences in the end.

Spark counts lengths, ranks the pieces of each length and joins ranks with the plan. Only counts by length and
by room reach Spark's driver, at most one number per token of the capacity.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.mixing import running_total
from eventide.llm.storage import stored
from eventide.sources.tables import load

#: White space and the word after it. The vocabulary's own split always has a border after a word, so these
#: units can be encoded one by one. U+001C to U+001F are no white space there.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Marks after a word that always stand apart from its letters.
CLOSING = frozenset(".,;:!?)")
HELD_UNITS = 1_000_000
ROWS_PER_BUCKET = 10_000
GROUPS = 192


class ByteBpeEncoder(dict):
    """Token ids of texts as packed little-endian 32-bit numbers; holds those of the words seen so far."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.library.get_added_tokens_decoder().values()]

    def __missing__(self, unit: str) -> bytes:
        if len(unit) > 1 and unit[-2].isalpha() and unit[-1] in CLOSING:
            packed = self[unit[:-1]] + self[unit[-1]]
        else:
            packed = self._packed(unit)
        if len(self) < HELD_UNITS:
            self[unit] = packed
        return packed

    def _packed(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks):
            return self._packed(text)
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> ByteBpeEncoder:
    """The worker's encoder, which keeps its known words from one task to the next."""
    return ByteBpeEncoder(path)


def _piece_writer(tokenizer_file: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(SparkFiles.get(tokenizer_file))
        for batch in batches:
            rows, pieces, starts, lengths, checks = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                packed = encoder.encode(text.as_py() or "") + end
                total, start, piece = len(packed) // 4, 0, 0
                stop = (total - 1) % capacity + 1
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    checks.append(zlib.crc32(packed[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, checks))],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return write


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int,
                 end_id: int) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each text's pieces of at most ``capacity``
    tokens, the end id included. All pieces but the first are full."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    id_type = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _piece_writer(os.path.basename(tokenizer_path), capacity, end_id),
        f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def equal_groups(counts: dict[int, int], groups: int) -> list[tuple[int, int]]:
    """(rounded length, number of pieces) of groups with equally many pieces, longest first."""
    lengths = sorted(counts, reverse=True)
    ends = np.cumsum([counts[x] for x in lengths])
    total = int(ends[-1]) if lengths else 0
    edges = [total * i // groups for i in range(groups + 1)]
    return [(lengths[int(np.searchsorted(ends, a, side="right"))], b - a)
            for a, b in zip(edges, edges[1:], strict=False) if b > a]


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size goes into one sequence so that the values add up to the most."""
    best = np.zeros(capacity + 1)
    taken = []
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(capacity // int(sizes.min())):
        worth = np.where(room >= 0, best[np.maximum(room, 0)] + values, 0.0)
        choice = worth.argmax(axis=1)
        new = worth[np.arange(capacity + 1), choice]
        taken.append(np.where(new > best + 1e-12, choice, -1))
        if (taken[-1] < 0).all():
            break
        best = np.maximum(best, new)
    used, left = np.zeros(len(sizes), dtype=np.int64), capacity
    for choice in reversed(taken):
        if choice[left] >= 0:
            used[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return used


def configurations(sizes: list[int], needs: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each, from the whole parts of the linear program's solution.

    The program finds the fewest sequences that hold ``needs`` pieces of each size. It starts from sequences of
    one size each and takes in a better configuration while the prices of the sizes show one.
    """
    if not sizes:
        return []
    size, need = np.array(sizes), np.array(needs, dtype=float)
    basis = np.diag(capacity // size).astype(float)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_configuration(size, prices, capacity)
        if new @ prices <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, need), np.linalg.solve(basis, new.astype(float))
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = new
    amounts = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(amounts) if n > 0]


def planned_places(counts: dict[int, int], capacity: int, groups: int) -> tuple[list[tuple], int]:
    """Places of the large pieces, those over a third of the capacity: (length, low, high, shift, n, first) and the number of sequences they take.

    Of the pieces of a length, those ranked from ``low`` up to ``high`` go to sequence
    ``first + (rank + shift) % n``.
    """
    places, first = [], counts.get(capacity, 0)
    if first:
        places.append((capacity, 0, first, 0, first, 0))
    large = {x: n for x, n in counts.items() if capacity // 3 < x < capacity}
    grouped = equal_groups(large, groups)
    sizes = sorted({size for size, _ in grouped}, reverse=True)
    needs = [sum(n for own, n in grouped if own == size) for size in sizes]
    # Positions count the large pieces from the longest to the shortest; a size owns a stretch of them.
    begin = dict(zip(sizes, np.cumsum([0, *needs]).tolist(), strict=False))
    ordered = sorted(large, reverse=True)
    before = np.cumsum([0] + [large[x] for x in ordered]).tolist()
    for uses, n in configurations(sizes, needs, capacity):
        for size, times in zip(sizes, uses, strict=True):
            low, high = begin[size], begin[size] + int(times) * n
            begin[size] = high
            at = max(0, bisect_left(before, low + 1) - 1)
            while times and at < len(ordered) and before[at] < high:
                start, stop = max(low, before[at]), min(high, before[at + 1])
                places.append((ordered[at], start - before[at], stop - before[at], before[at] - low, n, first))
                at += 1
        first += n
    return places, first


def best_fit(counts: dict[int, int], rooms: dict[int, int], capacity: int) -> list[tuple[int, int, dict[int, int]]]:
    """(room, number of sequences, pieces by length) for pieces put where the least room is left.

    Sequences with equal room and equal additions are handled as one class. Each length splits few classes, so
    there are about as many as lengths. New sequences have the whole capacity as their room.
    """
    classes: dict[int, list[tuple[int, int, dict[int, int]]]] = defaultdict(list)
    for room, n in rooms.items():
        classes[room].append((room, n, {}))
    free = sorted(classes)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                per = min(capacity // length, left)
                origin, n, held = capacity, left // per, {}
                room = capacity
            else:
                room, per = free[at], 1
                origin, n, held = classes[room].pop()
                if not classes[room]:
                    del free[at]
                per = min(room // length, left)
                if n * per > left:
                    use = left // per
                    classes[room].append((origin, n - use, held))
                    if len(classes[room]) == 1:
                        insort(free, room)
                    n = use
            left -= n * per
            after = room - per * length
            classes[after].append((origin, n, {**held, length: held.get(length, 0) + per}))
            if len(classes[after]) == 1:
                insort(free, after)
    return [entry for own in classes.values() for entry in own if entry[2]]


def _ranked(df: DataFrame, group: str, order: list[str], rows: int) -> DataFrame:
    """``rank`` from 0 within the group, worked out in buckets, as one group may hold most of the rows."""
    bucket = F.pmod(F.xxhash64(*order), F.lit(rows // ROWS_PER_BUCKET + 1))
    return running_total(df.withColumn("_bucket", bucket), group, "_bucket", order, F.lit(1), "rank").drop("_bucket")


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A plan as a table; its rows are bounded by the capacity, so it can be sent to every task."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return F.broadcast(spark.createDataFrame(pa.table(
        {name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})))


def assign_sequences(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` to a stored table with columns ``id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``; no sequence's lengths exceed ``capacity``."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = _ranked(pieces, "length", ["id", "piece", "start", "ids_crc32"], sum(counts.values()))
    places, n_planned = planned_places(counts, capacity, groups)
    plan = _table(spark, places, ["length", "low", "high", "shift", "n", "first"])
    here: Column = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    marked = stored(ranked.alias("p").join(plan.alias("q"), (F.col("p.length") == F.col("q.length")) & here, "left")
                    .select("p.*", (F.col("first") + (F.col("rank") + F.col("shift")) % F.col("n")).alias("sequence_id")),
                    "planned-pieces")
    planned = marked.filter(F.col("sequence_id").isNotNull())

    rooms = stored(planned.filter(F.col("length") < capacity).groupBy("sequence_id")
                   .agg((capacity - F.sum("length")).alias("room")).filter("room > 0"), "sequence-rooms")
    by_room = {r["room"]: r["n"] for r in rooms.groupBy("room").agg(F.count(F.lit(1)).alias("n")).collect()}
    for length, low, high, *_ in places:
        counts[length] -= high - low
    # The rest of a length are its unplanned ranks; they are ranked anew from 0.
    rest = _ranked(marked.filter(F.col("sequence_id").isNull()).drop("rank", "sequence_id"), "length",
                   ["id", "piece", "start", "ids_crc32"], sum(counts.values()))
    fills, taken, used = [], defaultdict(int), defaultdict(int)
    for room, n, held in best_fit({x: n for x, n in counts.items() if n}, by_room, capacity):
        for length, times in held.items():
            fills.append((length, taken[length], taken[length] + n * times, n, room, used[room]))
            taken[length] += n * times
        used[room] += n
    fill = _table(spark, fills, ["length", "low", "high", "n", "room", "first"])
    filled = rest.alias("p").join(fill.alias("q"), (F.col("p.length") == F.col("q.length")) & here).select(
        "p.*", "room", (F.col("first") + (F.col("rank") - F.col("low")) % F.col("n")).alias("place"))
    open_ones = _ranked(rooms, "room", ["sequence_id"], sum(by_room.values())).withColumnRenamed("rank", "place")
    new = filled.filter(F.col("room") == capacity).withColumn("sequence_id", n_planned + F.col("place"))
    old = filled.filter(F.col("room") < capacity).join(open_ones, ["room", "place"])
    columns = [*pieces.columns, "sequence_id"]
    return planned.select(columns).unionByName(new.select(columns)).unionByName(old.select(columns))


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, groups: int = GROUPS) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut; all of their pieces but the first are full. Returns per
    piece the id, ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (where it begins in its sequence, without gaps).

    A null text counts as empty and has the end id only. Each row is packed, with or without an id, repeated or
    not. Other columns are ignored. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id), "token-pieces")
    placed = stored(assign_sequences(pieces, capacity, groups), "packed-pieces")
    # A sequence's pieces are few: every piece has at least one token.
    offset = running_offsets(placed.filter(F.col("length") < capacity))
    full = placed.filter(F.col("length") == capacity).withColumn("offset", F.lit(0).cast("long"))
    return offset.unionByName(full).select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                                           "sequence_id", "offset")


def running_offsets(placed: DataFrame) -> DataFrame:
    """Add ``offset``: the lengths of the pieces before this one in its sequence, longest first."""
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "piece", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens of the 50k byte-level vocabulary in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(load(spark, data_dir, "documents"), tokenizer)
