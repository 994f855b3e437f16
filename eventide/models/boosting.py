"""Gradient-boosted trees on Spark (Chen and Guestrin 2016; Ke et al. 2017).

Binary logistic, softmax multiclass and squared-error objectives with the
regularisation of the reference's boosters: learning rate, depth, gamma
(minimum split loss), L1 (``reg_alpha``) and L2 (``reg_lambda``) on leaf
weights, minimum child Hessian, minimum rows per leaf, row subsampling per
round and column subsampling per tree. Trees grow leaf-wise: ``num_leaves`` caps
leaves per tree, and the leaf whose split gains most in the whole tree is split next.

Several hyperparameter trials can be fitted in the same passes: each trial's
trees are separate slots of :mod:`eventide.models.trees`, so a search costs
about as many Spark jobs as its slowest trial.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.models import trees as T

MAX_DEPTH = 60                         # of trees without a depth limit; node numbers double with each level


@dataclass
class BoostParams:
    objective: str = "binary"          # binary | softmax | squared
    num_class: int = 1
    rounds: int = 100
    eta: float = 0.3
    max_depth: int = 6
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    min_data: int = 1
    min_gain: float = 0.0
    subsample: float = 1.0
    bagging_freq: int = 1
    colsample_bytree: float = 1.0
    num_leaves: int | None = None
    early_stopping: int | None = None
    keep_best: bool = False            # drop the rounds after the best one, also without early stopping
    metric: str = "logloss"            # logloss | auc | mlogloss | rmse
    seed: int = 0
    holdout_role: int | None = None    # if set: train on every other role, validate on this one

    @property
    def width(self) -> int:
        return self.num_class if self.objective == "softmax" else 1


def prepare_rows(df: DataFrame, key: str, label, features: Sequence[str],
                 cuts: dict[str, list[float]], role) -> DataFrame:
    """Training layout: _key, _role (0 train, 1 validation, 2 test), _y, _bins."""
    return T.with_bins(df, features, cuts,
                       [F.col(key).cast("long").alias("_key"), role.cast("int").alias("_role"),
                        label.cast("double").alias("_y")])


def _softmax(m: np.ndarray) -> np.ndarray:
    z = np.exp(m - m.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _slot_layout(trials: Sequence[BoostParams]) -> list[tuple[int, int]]:
    """(trial, class) per slot."""
    return [(t, k) for t, p in enumerate(trials) for k in range(p.width)]


def _probabilities(margin: np.ndarray, trials, offsets, t) -> np.ndarray:
    p = trials[t]
    m = margin[:, offsets[t]:offsets[t] + p.width]
    if p.objective == "softmax":
        return _softmax(m)
    if p.objective == "binary":
        return 1.0 / (1.0 + np.exp(-m[:, 0]))
    return m[:, 0]


def fit_boosted(rows: DataFrame, n_features: int, trials: Sequence[BoostParams],
                checkpoint_every: int = 10, auc_roles: Sequence[int] = (1,)):
    """Fit every trial on ``prepare_rows`` output; rows with role 0 train.

    Returns (models, history): one model dict per trial (trees truncated to the
best round when early stopping) and rows (trial, round, role, metric, value).

    Each round adds its trees to the cached margins; the rows are written once in ``checkpoint_every`` rounds,
    so plans stay short.
    """
    trials = list(trials)
    layout = _slot_layout(trials)
    offsets, pos = [], 0
    for p in trials:
        offsets.append(pos)
        pos += p.width
    n_slots = pos

    # Starting margins: the mean of the trial's own training rows for squared error, its
    # log-odds for binary trials, zero for softmax.
    by_role = rows.groupBy("_role").agg(
        F.count("_y").alias("n"), F.sum("_y").alias("total"), F.count(F.lit(1)).alias("rows")).collect()
    sums = {r["_role"]: (r["n"], r["total"]) for r in by_role}
    base = []
    for p in trials:
        own = [v for role, v in sums.items() if v[0] and
               (role != p.holdout_role if p.holdout_role is not None else role == T.ROLE_TRAIN)]
        mean_y = sum(total for _, total in own) / sum(n for n, _ in own) if own else 0.5
        if p.objective == "squared":
            base.append([mean_y])
        elif p.objective == "binary":
            m = min(max(mean_y, 1e-6), 1 - 1e-6)
            base.append([float(np.log(m / (1 - m)))])
        else:
            base.append([0.0] * p.width)
    flat_base = [v for b in base for v in b]
    data = T.row_blocks(rows, sum(r["rows"] for r in by_role), n_features, flat_base, n_slots)
    data = data._replace(table=data.table.persist())
    layout_of_bins = data.layout

    round_trees: list[list[list[T.Tree]]] = [[] for _ in trials]
    history = []
    best = [(None, 0) for _ in trials]        # (best value, best round)
    active = set(range(len(trials)))
    max_rounds = max(p.rounds for p in trials)
    rng = np.random.default_rng([trials[0].seed, 17])

    for rnd in range(1, max_rounds + 1):
        active = {t for t in active if rnd <= trials[t].rounds}
        if not active:
            break
        slots = [s for s, (t, _) in enumerate(layout) if t in active]
        params, depth, budget = {}, {}, {}
        for s in slots:
            t, _ = layout[s]
            p = trials[t]
            features = None
            if p.colsample_bytree < 1.0:
                k = max(1, int(p.colsample_bytree * n_features))
                features = sorted(rng.choice(n_features, size=k, replace=False).tolist())
            params[str(s)] = {"criterion": "newton", "lam": p.reg_lambda, "alpha": p.reg_alpha,
                              "gamma": p.gamma, "min_child_weight": p.min_child_weight,
                              "min_data": p.min_data, "min_gain": p.min_gain,
                              "features": features, "seed": p.seed, "round": rnd}
            depth[s] = p.max_depth if p.max_depth and p.max_depth > 0 else MAX_DEPTH
            budget[s] = p.num_leaves

        def counted(block, t, rnd=rnd):
            p = trials[t]
            mask = (block.role != p.holdout_role) if p.holdout_role is not None else block.role == T.ROLE_TRAIN
            if p.subsample < 1.0:
                bag = (rnd - 1) // max(1, p.bagging_freq)
                mask = mask & (T.uniform(block.key, p.seed, bag, t) < p.subsample)
            return mask

        def stats_fn(block):
            @lru_cache(maxsize=1)
            def of_trial(t):
                return _probabilities(block.margin, trials, offsets, t), counted(block, t)

            def of_slot(slot):
                t, k = layout[slot]
                prob, mask = of_trial(t)
                if trials[t].objective == "softmax":
                    prob, hit = prob[:, k], block.y == k
                else:
                    hit = block.y
                h = np.ones_like(prob) if trials[t].objective == "squared" else np.maximum(prob * (1 - prob), 1e-16)
                return [prob - hit, h, None], mask

            return of_slot

        def leaf_fn(slot, stats):
            t, _ = layout[slot]
            p = trials[t]
            g, h = float(stats[0]), float(stats[1])
            weight = h + p.reg_lambda
            return [-float(T._soft(g, p.reg_alpha)) / weight * p.eta if weight else 0.0]

        # Every level of the trees reads the rows again, so those that count for none of them are left out first.
        sample = data
        if data.tasks > 1 and all(trials[t].holdout_role is None for t in active):
            sample = T.only_rows(data, lambda block, ts=sorted(active): np.any([counted(block, t) for t in ts], axis=0))
            sample.table.persist()
        grown = T.grow(sample, 3, stats_fn, slots, params, leaf_fn, depth, budget)
        if sample is not data:
            sample.table.unpersist()
        for t in active:
            round_trees[t].append([grown[offsets[t] + k] for k in range(trials[t].width)])

        def add_trees(batches, new={s: grown[s].compact(1) for s in slots}):
            for batch in batches:
                margins = []
                for block in T.read_blocks([batch], layout_of_bins):
                    margin = block.margin.copy()
                    for s, arrays in new.items():
                        margin[:, s] += arrays[4][T.route(block.bins, arrays)][:, 0]
                    margins.append(margin.tobytes())
                yield batch.set_column(4, "margins", pa.array(margins, pa.binary()))

        previous, table = data.table, data.table.mapInArrow(add_trees, T.BLOCK_SCHEMA)
        data = data._replace(table=(table.checkpoint() if rnd % checkpoint_every == 0 else table).persist())
        # The metrics job fills the new cache; only then is the previous one released.
        values = _round_metrics(data, trials, offsets, sorted(active), auc_roles)
        previous.unpersist()
        for (t, role, metric), value in values.items():
            history.append((t, rnd, role, metric, value))
        for t in sorted(active):
            p = trials[t]
            if not p.early_stopping and not p.keep_best:
                best[t] = (None, rnd)
                continue
            role = p.holdout_role if p.holdout_role is not None else T.ROLE_VALID
            value = values.get((t, role, p.metric))
            if value is None:
                best[t] = (None, rnd)
                continue
            better = best[t][0] is None or (value > best[t][0] if p.metric == "auc"
                                             else value < best[t][0])
            if better:
                best[t] = (value, rnd)
            elif p.early_stopping and rnd - best[t][1] >= p.early_stopping:
                active.discard(t)
    data.table.unpersist()

    models = []
    for t, p in enumerate(trials):
        keep = best[t][1] or len(round_trees[t])
        models.append({"params": asdict(p), "base": base[t], "best_round": keep,
                       "trees": [[tr.to_json() for tr in rt] for rt in round_trees[t][:keep]]})
    return models, history


SCORE_RANGES = 64
_PARTIAL = "trial int, role int, part int, loss double, n long, scores binary, positives binary, negatives binary"


def _score_counts(score: np.ndarray, pos: np.ndarray, neg: np.ndarray):
    """Distinct scores in ascending order with their positives and negatives."""
    values, at = np.unique(score, return_inverse=True)
    return values, np.bincount(at, pos, len(values)), np.bincount(at, neg, len(values))


def _round_metrics(data: T.Blocks, trials, offsets, active, auc_roles):
    """Loss per (trial, role) as partial sums, plus the exact ROC AUC of binary trials that ask for it.

    Scores are counted per range of scores, so no task has to hold all of them; the driver adds up a few numbers
    for each range.
    """
    ranges = 1 if data.tasks == 1 else SCORE_RANGES
    bins = data.layout

    def losses(p, prob, y):
        if p.objective == "softmax":
            hit = prob[np.arange(len(y)), np.clip(y.astype(np.int64), 0, p.width - 1)]
            return -np.log(np.clip(hit, 1e-15, 1 - 1e-15))
        if p.objective == "binary":
            pc = np.clip(prob, 1e-15, 1 - 1e-15)
            return -(y * np.log(pc) + (1 - y) * np.log(1 - pc))
        return (prob - y) ** 2

    def partial(batches):
        blocks = list(T.read_blocks(batches, bins))
        for t in active:
            p, rows = trials[t], []
            sums: dict[int, list] = {}
            scored: dict[int, list] = {}
            for block in blocks:
                prob = _probabilities(block.margin, trials, offsets, t)
                loss = losses(p, prob, block.y)
                for r in np.unique(block.role).tolist():
                    of_role = block.role == r
                    held = sums.setdefault(r, [0.0, 0])
                    held[0] += float(loss[of_role].sum())
                    held[1] += int(of_role.sum())
                    if p.objective == "binary" and p.metric == "auc" and (not auc_roles or r in auc_roles):
                        known = of_role & ~np.isnan(block.y)
                        scored.setdefault(r, []).append((prob[known], block.y[known] == 1))
            rows += [(t, r, -1, loss, n, b"", b"", b"") for r, (loss, n) in sums.items()]
            for r, parts in scored.items():
                prob, hit = (np.concatenate(x) for x in zip(*parts))
                score, pos, neg = _score_counts(prob, hit, ~hit)
                at = np.minimum((score * ranges).astype(np.int64), ranges - 1)
                for k in np.unique(at).tolist():
                    own = at == k
                    rows.append((t, r, k, 0.0, 0, *(x[own].tobytes() for x in (score, pos, neg))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), (
                        pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), *[pa.binary()] * 3))],
                    [c.split()[0] for c in _PARTIAL.split(", ")])

    def add_up(batches):
        """Per trial, role and range: loss and rows, or positives, negatives and the pairs in the right order."""
        sums, scored = {}, {}
        for batch in batches:
            for r in batch.to_pylist():
                key = r["trial"], r["role"], r["part"]
                if r["part"] < 0:
                    loss, n = sums.get(key, (0.0, 0))
                    sums[key] = loss + r["loss"], n + r["n"]
                else:
                    scored.setdefault(key, []).append(
                        [np.frombuffer(r[c]) for c in ("scores", "positives", "negatives")])
        rows = [(*key, loss, float(n), 0.0) for key, (loss, n) in sums.items()]
        for key, parts in scored.items():
            _, pos, neg = _score_counts(*(np.concatenate(x) for x in zip(*parts)))
            below = np.cumsum(neg) - neg
            rows.append((*key, float(pos.sum()), float(neg.sum()), float((pos * (below + 0.5 * neg)).sum())))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (*[pa.int32()] * 3, *[pa.float64()] * 3))],
                ["trial", "role", "part", "a", "b", "pairs"])

    sums = data.table.mapInArrow(partial, _PARTIAL)
    if data.tasks > 1:
        sums = sums.repartition(data.tasks, "trial", "role", "part")
    out, areas = {}, {}
    for r in sorted(sums.mapInArrow(add_up, "trial int, role int, part int, a double, b double, pairs double").collect()):
        p = trials[r["trial"]]
        if r["part"] >= 0:
            pos, neg, pairs = areas.get((r["trial"], r["role"]), (0.0, 0.0, 0.0))
            areas[r["trial"], r["role"]] = pos + r["a"], neg + r["b"], pairs + r["pairs"] + r["a"] * neg
            continue
        name = {"softmax": "mlogloss", "binary": "logloss", "squared": "rmse"}[p.objective]
        value = r["a"] / r["b"]
        out[(r["trial"], r["role"], name)] = float(np.sqrt(value)) if p.objective == "squared" else value
    for (t, role), (pos, neg, pairs) in areas.items():
        out[(t, role, "auc")] = pairs / (pos * neg) if pos and neg else None
    return out


# ---------------------------------------------------------------- scoring

def model_trees(model: dict) -> list[list[T.Tree]]:
    return [[T.Tree.from_json(t) for t in rt] for rt in model["trees"]]


def raw_scores(bins: np.ndarray, model: dict, trees=None) -> np.ndarray:
    """Margins of rows (n x width) from binned features."""
    trees = trees if trees is not None else model_trees(model)
    width = len(model["base"])
    margin = np.tile(np.asarray(model["base"], dtype=np.float64), (bins.shape[0], 1))
    for rt in trees:
        for k, tree in enumerate(rt):
            arrays = tree.compact(1)
            margin[:, k] += arrays[4][T.route(bins, arrays)][:, 0]
    return margin if width > 1 else margin[:, :1]


def score_binned(df: DataFrame, model: dict, n_features: int, keep: Sequence[str],
                 output: str = "probs") -> DataFrame:
    """Append ``probs`` (array<double>) or ``score`` computed from the ``_bins`` column."""
    objective = model["params"]["objective"]
    trees = model_trees(model)
    fields = [f for f in df.schema.fields if f.name in keep]
    from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
    out_type = ArrayType(DoubleType()) if objective != "squared" else DoubleType()
    schema = StructType(fields + [StructField(output, out_type)])

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            bins = T._list_matrix(batch.column("_bins"), n_features, np.int64)
            margin = raw_scores(bins, model, trees)
            cols = [batch.column(f.name) for f in fields]
            if objective == "softmax":
                p = _softmax(margin)
                width = p.shape[1]
                offs = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
                cols.append(pa.ListArray.from_arrays(offs, pa.array(p.ravel())))
            elif objective == "binary":
                p1 = 1.0 / (1.0 + np.exp(-margin[:, 0]))
                offs = pa.array(np.arange(0, n * 2 + 1, 2, dtype=np.int32))
                cols.append(pa.ListArray.from_arrays(offs, pa.array(
                    np.column_stack([1 - p1, p1]).ravel())))
            else:
                cols.append(pa.array(margin[:, 0]))
            yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def _arrow_schema(schema):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def save_json(spark, obj: dict, path: str) -> None:
    """Write a JSON document as a one-line text folder (shared storage friendly)."""
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def load_json(spark, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
