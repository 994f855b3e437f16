"""Histogram tree growing on Spark: boosted trees and random forests.

Training rows stay on the executors. Features are binned once (quantile cuts)
and the rows packed into blocks: one table row holds the bins of many training
rows, feature by feature. Trees then grow best split first; the open leaves of
every tree being grown are searched in one Spark job:

1. ``mapInArrow`` routes each row down the partial trees and sums per-row
   statistics (gradient and Hessian for boosting, weighted class counts for a
   forest) into one histogram per task and open leaf;
2. the histograms are repartitioned by (slot, node);
3. a second ``mapInArrow`` adds them up and picks every node's best split on the
   executors, so only one row per node reaches the driver.

A table small enough for one task needs no exchange: the task takes the same steps
until its trees are grown.

A *slot* is one tree being grown: a class of a softmax round, one tree of a
forest, or one hyperparameter trial, so many trees share every pass. After a
round, another ``mapInArrow`` adds the new trees' outputs to the margins.

Missing values get bin 0 and therefore always go left. A split "bin <= b goes
left" is equivalent to a threshold on the raw value, because bins are monotone.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir

ROLE_TRAIN, ROLE_VALID, ROLE_TEST = 0, 1, 2


# ---------------------------------------------------------------- task-side numpy helpers

def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Uniform draws in [0, 1) fixed by the row keys and the salts (seed, round, tree)."""
    h = _mix(keys.astype(np.int64).view(np.uint64))
    for s in salts:
        h = _mix(h ^ _mix(np.full(1, int(s) & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)))
    return (h >> np.uint64(11)).astype(np.float64) * (2.0 ** -53)


_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(25)])


def poisson_one(u: np.ndarray) -> np.ndarray:
    """Poisson(1) counts by inverse CDF, for bootstrap weights."""
    return np.searchsorted(_POISSON_CDF, u, side="right").astype(np.float64)


def _list_matrix(col: pa.Array, width: int, dtype) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    values = col.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(-1, width)


# ---------------------------------------------------------------- trees

@dataclass
class Tree:
    """A binary tree over binned features with heap node ids (children 2i+1, 2i+2)."""

    internal: dict = field(default_factory=dict)   # id -> (feature, threshold bin)
    leaves: dict = field(default_factory=dict)     # id -> list of output values
    pending: dict = field(default_factory=dict)    # id -> stats, nodes still growing

    def to_json(self) -> dict:
        return {"internal": {str(k): list(v) for k, v in self.internal.items()},
                "leaves": {str(k): list(v) for k, v in self.leaves.items()}}

    @classmethod
    def from_json(cls, d: dict) -> "Tree":
        return cls(internal={int(k): tuple(v) for k, v in d["internal"].items()},
                   leaves={int(k): list(v) for k, v in d["leaves"].items()})

    def compact(self, width: int | None = None):
        """Arrays for vectorised routing: feature (-1 leaf, -2 pending), threshold, children, values."""
        if width is None:
            width = max([len(v) for v in self.leaves.values()] or [1])
        ids = sorted(set(self.internal) | set(self.leaves) | set(self.pending))
        if not ids:
            ids = [0]
        index = {node: i for i, node in enumerate(ids)}
        n = len(ids)
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n, dtype=np.int64)
        left = np.zeros(n, dtype=np.int64)
        right = np.zeros(n, dtype=np.int64)
        value = np.zeros((n, width))
        heap = np.array(ids, dtype=np.int64)
        for node, i in index.items():
            if node in self.internal:
                f, t = self.internal[node]
                feat[i], thr[i] = f, t
                left[i], right[i] = index[2 * node + 1], index[2 * node + 2]
            elif node in self.pending:
                feat[i] = -2
            elif node in self.leaves:
                value[i] = self.leaves[node]
        return feat, thr, left, right, value, heap


def route(bins: np.ndarray, arrays, rows: np.ndarray | None = None) -> np.ndarray:
    """Compact index of the node (leaf or pending) that each row, or each of ``rows``, reaches."""
    feat, thr, left, right, _, _ = arrays
    inner = feat >= 0
    ends = np.arange(len(feat))
    # A node without children leads back to itself, so rows that have arrived can wait for others.
    children = np.column_stack([np.where(inner, right, ends), np.where(inner, left, ends)]).ravel()
    n, width = bins.shape
    by_feature = bins.flags.f_contiguous
    cells = bins.ravel(order="F" if by_feature else "C")
    start = np.where(inner, feat, 0) * (n if by_feature else 1)
    rows = np.arange(n) if rows is None else rows
    at = rows if by_feature else rows * width
    reached = np.zeros(len(rows), dtype=np.int64)
    node, moving, n_moving = reached, None, len(rows) if inner[0] else 0
    while n_moving:
        node = children[2 * node + (cells[start[node] + at] <= thr[node])]
        on_way = inner[node]
        n_moving = np.count_nonzero(on_way)
        if n_moving < 0.6 * len(node):
            if moving is None:
                reached, moving = node, np.flatnonzero(on_way)
            else:
                reached[moving] = node
                moving = moving[on_way]
            node, at = node[on_way], at[on_way]
    return reached


def tree_values(bins: np.ndarray, tree: Tree, width: int) -> np.ndarray:
    arrays = tree.compact(width)
    return arrays[4][route(bins, arrays)]


# ---------------------------------------------------------------- binning

def bin_column(x: Column, cuts: Sequence[float]) -> Column:
    """0 for NULL/NaN, else 1 + the number of cuts <= x."""
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    xd = x.cast("double")
    return F.when(xd.isNull() | F.isnan(xd), F.lit(0)).otherwise(
        F.size(F.filter(arr, lambda c: c <= xd)) + 1).cast("int")


def bins_array(features: Sequence[str], cuts: dict[str, list[float]]) -> Column:
    """The bins of ``features`` as one array column (a linear scan of the cuts per value)."""
    return F.array(*[bin_column(F.col(f), cuts.get(f, [])) for f in features])


def with_bins(df: DataFrame, features: Sequence[str], cuts: dict[str, list[float]],
              keep: Sequence[Column | str], output: str = "_bins") -> DataFrame:
    """Select ``keep`` plus the bin array of ``features``, found by binary search.

    Same numbering as :func:`bin_column`. Values are looked up a column at a time, since a plan with an expression
    for each of many features is too long to be compiled.
    """
    known = [np.unique(np.asarray(cuts.get(f, []), dtype=np.float64)) for f in features]

    @F.arrow_udf("array<int>")
    def find_bins(values: pa.Array) -> pa.Array:
        x = _list_matrix(values, len(known), np.float64).T
        bins = np.empty((x.shape[1], len(known)), dtype=np.int32)
        for f, (own, column) in enumerate(zip(known, x)):
            bins[:, f] = np.where(np.isnan(column), 0, np.searchsorted(own, column, side="right") + 1)
        return pa.ListArray.from_arrays(np.arange(0, bins.size + 1, len(known), dtype=np.int32), bins.ravel())

    values = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in features])
    return df.select(*keep, find_bins(values).alias(output))


def cuts_from_table(table: DataFrame) -> dict[str, list[float]]:
    out: dict[str, list[float]] = {}
    for r in table.orderBy("feature", "cut_index").collect():
        out.setdefault(r["feature"], []).append(float(r["cut"]))
    return out


# ---------------------------------------------------------------- blocks of rows

BLOCK_ROWS = 50_000
ROWS_PER_TASK = 600_000
CELLS_PER_TASK = 20_000_000
BLOCK_SCHEMA = "keys binary, roles binary, labels binary, bins binary, margins binary"


class BinLayout(NamedTuple):
    """Where each feature's bins stand in a histogram, and the bin most rows have (-1 where there is none)."""

    starts: np.ndarray
    usual: list[int]

    @property
    def feature_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


class Blocks(NamedTuple):
    """Training rows packed by :func:`row_blocks`."""

    table: DataFrame
    tasks: int
    layout: BinLayout


class Counted(NamedTuple):
    """Rows of a block that count for a tree, and their bins.

    ``bins`` has those of each feature without a usual bin. Of the others only the bins that are not the usual one are
    listed: the row's place in ``rows``, and the bin's place among the bins of these features.
    """

    rows: np.ndarray
    bins: dict[int, np.ndarray]
    rare_rows: np.ndarray
    rare_bins: np.ndarray


class Block:
    """Training rows of one table row; ``bins`` and ``margin`` have a column per feature and slot."""

    def __init__(self, row: Sequence[pa.BinaryScalar], n_features: int):
        keys, roles, labels, bins, margins = (v.as_buffer() for v in row)
        self.key, self.role = np.frombuffer(keys, np.int64), np.frombuffer(roles, np.int32)
        self.y = np.frombuffer(labels, np.float64)
        self.bins = np.frombuffer(bins, np.uint16).reshape(n_features, -1).T
        self.margin = np.frombuffer(margins, np.float64).reshape(len(self.y), -1)
        self._counted: tuple[np.ndarray | None, Counted | None] = (None, None)

    def counted(self, mask: np.ndarray, layout: BinLayout) -> Counted:
        """The rows of ``mask``; kept for the next tree, which often has the same ones."""
        if self._counted[0] is not mask:
            rows = np.flatnonzero(mask)
            full, rare_rows, rare_bins, start = {}, [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
            for f, usual in enumerate(layout.usual):
                own = self.bins[:, f][rows]
                if usual < 0:
                    full[f] = own
                    continue
                rare_rows.append(np.flatnonzero(own != usual))
                rare_bins.append(own[rare_rows[-1]] + np.int64(start))
                start += int(layout.starts[f + 1] - layout.starts[f])
            self._counted = mask, Counted(rows, full, np.concatenate(rare_rows), np.concatenate(rare_bins))
        return self._counted[1]


def read_blocks(batches, layout: BinLayout):
    for batch in batches:
        for row in zip(*batch.columns):
            yield Block(row, len(layout.starts) - 1)


def row_blocks(rows: DataFrame, n_rows: int, n_features: int, margins: Sequence[float] = (),
               slots: int = 1) -> Blocks:
    """Pack ``_key``, ``_role``, ``_y`` and ``_bins`` of training rows, each with the same ``margins``.

    Small tables stay in one task, which needs no exchange. Large ones get the same number of tasks for every core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    small = n_rows * n_features * slots <= CELLS_PER_TASK
    tasks = 1 if small else cores * math.ceil(n_rows / (cores * ROWS_PER_TASK))

    def packed(batches):
        table = pa.Table.from_batches(batches)
        bins = _list_matrix(table.column("_bins"), n_features, np.int64)
        if bins.max() > np.iinfo(np.uint16).max:
            raise ValueError("a feature has more bins than fit 16 bits")
        columns = [table.column(c).to_numpy().astype(t) for c, t in (
            ("_key", np.int64), ("_role", np.int32), ("_y", np.float64))]
        columns += [bins.T.astype(np.uint16, order="C"), np.tile(np.asarray(margins, dtype=np.float64), len(bins))]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                          ["keys", "roles", "labels", "bins", "margins"])

    def pack(batches):
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield packed(held)
                held, n = [], 0
        if held:
            yield packed(held)

    def usual_bins(batches):
        for batch in batches:
            for bins in batch.column("bins"):
                for f, own in enumerate(np.frombuffer(bins.as_buffer(), np.uint16).reshape(n_features, -1)):
                    counts = np.bincount(own)
                    yield pa.RecordBatch.from_pydict({
                        "feature": [f], "top": [len(counts)], "usual": [int(counts.argmax())],
                        "hits": [int(counts.max())]})

    checkpoint_dir(rows.sparkSession)
    table = rows.repartition(tasks, "_key").mapInArrow(pack, BLOCK_SCHEMA).checkpoint()
    found = {r["feature"]: r for r in table.select("bins").mapInArrow(
        usual_bins, "feature long, top long, usual long, hits long").groupBy("feature").agg(
        F.max("top").alias("top"), F.max_by("usual", "hits").alias("usual"), F.sum("hits").alias("hits")).collect()}
    sizes = [found[f]["top"] if found else 1 for f in range(n_features)]
    usual = [found[f]["usual"] if found and found[f]["hits"] > 0.6 * n_rows else -1 for f in range(n_features)]
    return Blocks(table, tasks, BinLayout(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), usual))


def only_rows(data: Blocks, mask_of) -> Blocks:
    """The blocks with only the rows that ``mask_of(block)`` marks, in the same order."""
    layout = data.layout

    def select(batches):
        for block in read_blocks(batches, layout):
            rows = np.flatnonzero(mask_of(block))
            if len(rows):
                columns = [block.key[rows], block.role[rows], block.y[rows], block.bins.T[:, rows], block.margin[rows]]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                                 ["keys", "roles", "labels", "bins", "margins"])

    return data._replace(table=data.table.mapInArrow(select, BLOCK_SCHEMA))


# ---------------------------------------------------------------- split search

def _soft(g, alpha):
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _newton_score(g, h, lam, alpha):
    t = _soft(g, alpha)
    return t * t / (h + lam)


def _gini_impurity(counts):
    total = counts.sum(axis=-1)
    safe = np.where(total > 0, total, 1.0)
    p = counts / safe[..., None]
    return total * (1.0 - (p * p).sum(axis=-1))


def best_splits(sums: np.ndarray, slot: int, nodes: np.ndarray, p: dict, layout: BinLayout) -> list[dict]:
    """The best split of each of ``nodes``, whose histograms ``sums`` holds (node, cell, statistic).

    ``p`` has criterion 'newton' or 'gini', lam, alpha, gamma, min_child_weight, min_data, min_gain, features
    (allowed list or None), features_per_node, seed and round.
    """
    starts, feature_of = layout.starts, layout.feature_of
    filled = sums.any(axis=2)
    running = np.cumsum(sums, axis=1)
    before = np.concatenate([np.zeros_like(running[:, :1]), running], axis=1)[:, starts[:-1]]
    left = running - before[:, feature_of]
    # Each feature's histogram sums to the node total; take the first feature.
    total = left[:, starts[1] - 1]
    right = total[:, None] - left
    seen = np.cumsum(filled, axis=1)
    ok = filled & (seen < seen[:, starts[1:] - 1][:, feature_of])
    if p.get("features") is not None:
        ok &= np.isin(feature_of, np.asarray(p["features"], dtype=np.int64))
    if p.get("features_per_node"):
        n_features = len(starts) - 1
        for i, node in enumerate(nodes):
            rng = np.random.default_rng([int(p.get("seed", 0)), slot, int(node), int(p.get("round", 0))])
            chosen = rng.choice(np.arange(n_features), size=min(p["features_per_node"], n_features), replace=False)
            ok[i] &= np.isin(feature_of, chosen)
    with np.errstate(divide="ignore", invalid="ignore"):
        if p["criterion"] == "newton":
            def score(s):
                return _newton_score(s[..., 0], s[..., 1], p["lam"], p["alpha"])
            gain = 0.5 * (score(left) + score(right) - score(total)[:, None]) - p["gamma"]
            ok &= (left[..., 1] >= p["min_child_weight"]) & (right[..., 1] >= p["min_child_weight"])
            ok &= (left[..., 2] >= p["min_data"]) & (right[..., 2] >= p["min_data"])
        else:
            gain = _gini_impurity(total)[:, None] - _gini_impurity(left) - _gini_impurity(right)
            ok &= (left.sum(axis=2) >= p["min_data"]) & (right.sum(axis=2) >= p["min_data"])
    ok &= np.isfinite(gain) & (gain > p.get("min_gain", 0.0))
    gain = np.where(ok, gain, -np.inf)
    rows = []
    for i, (node, cell) in enumerate(zip(nodes.tolist(), np.argmax(gain, axis=1).tolist())):
        row = {"slot": slot, "node": node, "feature": -1, "thr": 0, "gain": 0.0, "left": [], "right": [],
               "total": total[i].tolist()}
        if ok[i, cell]:
            f = int(feature_of[cell])
            row |= {"feature": f, "thr": cell - int(starts[f]), "gain": float(gain[i, cell]),
                    "left": left[i, cell].tolist(), "right": right[i, cell].tolist()}
        rows.append(row)
    return rows


SPLIT_SCHEMA = ("slot int, node long, feature int, thr int, gain double, "
                "left array<double>, right array<double>, total array<double>")
_SPLIT_ARROW = pa.schema([("slot", pa.int32()), ("node", pa.int64()), ("feature", pa.int32()), ("thr", pa.int32()),
                          ("gain", pa.float64()), *[(c, pa.list_(pa.float64())) for c in ("left", "right", "total")]])
NODES_AT_ONCE = 64


# ---------------------------------------------------------------- growing

def _histograms(blocks: list[Block], stats_of: list, slot: int, arrays, width: int, layout: BinLayout):
    """Ids of the open leaves that rows of ``blocks`` reach, and their histograms (node, cell, statistic)."""
    starts = layout.starts
    open_at = np.flatnonzero(arrays[0] == -2)
    place = np.full(len(arrays[0]), -1)
    place[open_at] = np.arange(len(open_at))
    k = len(open_at)
    sums = np.zeros((k, int(starts[-1]), width))
    reached = np.zeros(k, dtype=bool)
    with_usual = [f for f, usual in enumerate(layout.usual) if usual >= 0]
    usual_cells = [int(starts[f]) + layout.usual[f] for f in with_usual]
    rare_cells = np.flatnonzero(np.isin(layout.feature_of, with_usual))
    rare_starts = np.searchsorted(rare_cells, starts[with_usual])
    for block, of_slot in zip(blocks, stats_of):
        stats, mask = of_slot(slot)
        counted = block.counted(mask, layout)
        node = place[route(block.bins, arrays, counted.rows)]
        active = np.flatnonzero(node >= 0)
        if not len(active):
            continue
        some = len(active) < len(node)
        here = node[active] if some else node
        rows = counted.rows[active] if some else counted.rows
        own = [None if s is None else s[rows] for s in stats]
        count = np.bincount(here, minlength=k)
        reached |= count > 0
        for f, bins in counted.bins.items():
            size = int(starts[f + 1] - starts[f])
            key = here * size + (bins[active] if some else bins)
            for d, s in enumerate(own):
                sums[:, starts[f]:starts[f + 1], d] += np.bincount(key, s, k * size).reshape(k, size)
        if not with_usual:
            continue
        # Most rows have the usual bin, whose sums are what the other bins leave of the node's.
        rare, bins = counted.rare_rows, counted.rare_bins
        if some:
            left = node[rare] >= 0
            rare, bins = rare[left], bins[left]
        key = node[rare] * len(rare_cells) + bins
        rare = counted.rows[rare]
        hits = np.bincount(key, minlength=k * len(rare_cells)).reshape(k, -1)
        has_usual = count[:, None] > np.add.reduceat(hits, rare_starts, axis=1)
        for d, (s, s_own) in enumerate(zip(stats, own)):
            cells = hits if s is None else np.bincount(key, s[rare], hits.size).reshape(k, -1)
            rest = np.bincount(here, s_own, k)[:, None] - np.add.reduceat(cells, rare_starts, axis=1)
            sums[:, rare_cells, d] += cells
            sums[:, usual_cells, d] += np.where(has_usual, rest, 0.0)
    return arrays[5][open_at[reached]], sums[reached]


def _own_splits(blocks, stats_of, slot: int, arrays, width: int, p: dict, layout: BinLayout) -> list[dict]:
    """Best splits of the open leaves of one tree where ``blocks`` are all rows."""
    nodes, sums = _histograms(blocks, stats_of, slot, arrays, width, layout)
    return [row for i in range(0, len(nodes), NODES_AT_ONCE)
            for row in best_splits(sums[i:i + NODES_AT_ONCE], slot, nodes[i:i + NODES_AT_ONCE], p, layout)]


def split_pass(data: Blocks, width: int, stats_fn, trees: dict[int, Tree], params: dict) -> list:
    """Best split of every pending node of every slot, one row per node.

    Each task sums its own rows first, so a node that holds most rows is still spread over many tasks.
    """
    compact = {s: t.compact(1) for s, t in trees.items() if t.pending}
    if not compact:
        return []
    layout = data.layout

    def histograms(batches):
        blocks = list(read_blocks(batches, layout))
        stats_of = [stats_fn(b) for b in blocks]
        for slot, arrays in compact.items():
            nodes, sums = _histograms(blocks, stats_of, slot, arrays, width, layout)
            if len(nodes):
                yield slot, nodes, sums

    def splits(slot, nodes, sums):
        for i in range(0, len(nodes), NODES_AT_ONCE):
            part = slice(i, i + NODES_AT_ONCE)
            yield pa.RecordBatch.from_pylist(
                best_splits(sums[part], slot, nodes[part], params[str(slot)], layout), schema=_SPLIT_ARROW)

    def pack(batches):
        for slot, nodes, sums in histograms(batches):
            cells = [np.flatnonzero(s.any(axis=1)).astype(np.int32) for s in sums]
            yield pa.RecordBatch.from_pydict({
                "slot": np.full(len(nodes), slot, dtype=np.int32), "node": nodes,
                "cells": pa.array([c.tobytes() for c in cells], pa.binary()),
                "sums": pa.array([s[c].tobytes() for s, c in zip(sums, cells)], pa.binary())})

    def add_up(batches):
        held: dict[int, dict[int, np.ndarray]] = {}
        for batch in batches:
            for slot, node, cells, part in zip(*(batch.column(i) for i in range(4))):
                into = held.setdefault(slot.as_py(), {}).setdefault(
                    node.as_py(), np.zeros((int(layout.starts[-1]), width)))
                into[np.frombuffer(cells.as_buffer(), np.int32)] += np.frombuffer(
                    part.as_buffer(), np.float64).reshape(-1, width)
        for slot, by_node in held.items():
            nodes = np.array(sorted(by_node))
            for i in range(0, len(nodes), NODES_AT_ONCE):
                some = nodes[i:i + NODES_AT_ONCE]
                yield from splits(slot, some, np.stack([by_node[n] for n in some.tolist()]))

    n_open = sum(len(t.pending) for t in trees.values())
    packed = data.table.mapInArrow(pack, "slot int, node long, cells binary, sums binary")
    return packed.repartition(min(n_open, data.tasks), "slot", "node").mapInArrow(add_up, SPLIT_SCHEMA).collect()


def choose_splits(found: dict[int, dict], max_depth: int, max_leaves: int | None) -> tuple[list[int], list[int]]:
    """Nodes to split, always the open leaf of largest gain next, and those to search before that is final.

    ``found`` holds the best split of every node searched so far. Leaves not searched yet are passed over; a
    later call, with their splits known, may choose them before others.
    """
    def open_leaf(node):
        if found[node]["feature"] >= 0:
            heapq.heappush(leaves, (-found[node]["gain"], node))

    chosen, unknown, leaves = [], [], []
    if 0 not in found:
        return [], [0] if max_depth > 0 else []
    open_leaf(0)
    while leaves and (max_leaves is None or len(chosen) + 1 < max_leaves):
        node = heapq.heappop(leaves)[1]
        chosen.append(node)
        last = max_leaves is not None and len(chosen) + 1 >= max_leaves
        if last or (node + 1).bit_length() >= max_depth:
            continue
        for child in (2 * node + 1, 2 * node + 2):
            if child in found:
                open_leaf(child)
            else:
                unknown.append(child)
    return chosen, unknown


def _grown_tree(found: dict[int, dict], chosen: list[int], leaf_of) -> Tree:
    inner = set(chosen)
    ends = {0: found[0]["total"] if 0 in found else None}
    for n in chosen:
        ends[2 * n + 1], ends[2 * n + 2] = found[n]["left"], found[n]["right"]
    return Tree(internal={n: (found[n]["feature"], found[n]["thr"]) for n in chosen},
                leaves={n: leaf_of(stats) for n, stats in ends.items() if n not in inner})


def _open_tree(found: dict[int, dict], pending: list[int]) -> Tree:
    """The part of a tree that leads to its ``pending`` leaves, so rows that reach none of them stop early."""
    inner, waiting = set(), set(pending)
    for node in pending:
        while node:
            node = (node - 1) // 2
            inner.add(node)
    ends = {child for n in inner for child in (2 * n + 1, 2 * n + 2)} - inner - waiting
    return Tree(internal={n: (found[n]["feature"], found[n]["thr"]) for n in inner},
                leaves={n: [0.0] for n in ends}, pending=dict.fromkeys(pending))


def grow(data: Blocks, width: int, stats_fn, slots: Sequence[int],
         params: dict, leaf_fn, max_depth: dict[int, int],
         max_leaves: dict[int, int | None] | None = None) -> dict[int, Tree]:
    """Grow one tree per slot, all slots in the same passes.

    The open leaf whose split gains most over the whole tree is split next, until ``max_leaves`` is reached.
    One pass searches all leaves that could still be chosen, so a tree takes about as many passes as it has
    levels, not one for each leaf. ``stats_fn(block)`` gives a function from a slot to the statistics of the
    block's rows, None for one that is always 1, and the mask of those that count.
    """
    budget = max_leaves or {}
    layout = data.layout

    def in_task(batches):
        blocks = list(read_blocks(batches, layout))
        stats_of = [stats_fn(b) for b in blocks]

        def search(waiting):
            return [row for s, tree in waiting.items() for row in _own_splits(
                blocks, stats_of, s, tree.compact(1), width, params[str(s)], layout)]

        for by_node in _find_splits(slots, width, max_depth, budget, search).values():
            rows = [row for row in by_node.values() if "slot" in row]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_SPLIT_ARROW)

    if data.tasks == 1:
        found = {s: {} for s in slots}
        for r in data.table.mapInArrow(in_task, SPLIT_SCHEMA).collect():
            found[r["slot"]][r["node"]] = r
    else:
        found = _find_splits(slots, width, max_depth, budget,
                             lambda waiting: split_pass(data, width, stats_fn, waiting, params))
    return {s: _grown_tree(found[s], choose_splits(found[s], max_depth[s], budget.get(s))[0], lambda stats, s=s: leaf_fn(
        s, np.zeros(width) if stats is None else np.asarray(stats))) for s in slots}


def _find_splits(slots: Sequence[int], width: int, max_depth: dict[int, int], budget: dict[int, int | None],
                 search) -> dict[int, dict[int, dict]]:
    """Best splits by slot and node, of all leaves that could be chosen; ``search`` finds those of partial trees."""
    found: dict[int, dict[int, dict]] = {s: {} for s in slots}
    while True:
        waiting = {}
        for s in slots:
            unknown = choose_splits(found[s], max_depth[s], budget.get(s))[1]
            if unknown:
                waiting[s] = _open_tree(found[s], unknown)
        if not waiting:
            return found
        nothing = {"feature": -1, "gain": 0.0, "total": [0.0] * width}
        for s, tree in waiting.items():
            found[s].update({node: nothing for node in tree.pending})
        for r in search(waiting):
            found[r["slot"]][r["node"]] = r


ROWS_PER_PARTITION = 250_000


def size_partitions(df: DataFrame, n_rows: int, key: str = "_key") -> DataFrame:
    """Hash-partition training rows by key into partitions of about ROWS_PER_PARTITION rows.

    The layout then depends only on the keys, so repeated runs see the same rows together.
    """
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_PARTITION)), key)
