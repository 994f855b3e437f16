"""Random forests grown with the histogram engine, with out-of-bag evaluation.

Every tree is a slot of :mod:`eventide.models.trees`, so all trees grow in the
same pass per level. Each row's bootstrap weight for tree t is a Poisson(1)
draw fixed by (seed, t, key), which makes the out-of-bag set of every tree
known without storing the bags: a row is out of bag for tree t exactly when
its weight is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.models import trees as T


def fit_forest(rows: DataFrame, n_features: int, n_classes: int, n_trees: int = 100,
               max_depth: int = 8, features_per_node: int | None = None, min_data: int = 1,
               seed: int = 0):
    """Grow ``n_trees`` Gini trees on ``prepare_rows`` output (``_y`` the class index).

    Returns a list of trees whose leaves hold class probabilities.
    """
    data = T.row_blocks(rows, rows.count(), n_features, slots=n_trees)
    data = data._replace(table=data.table.persist())
    k = features_per_node or max(1, int(math.sqrt(n_features)))
    params = {str(t): {"criterion": "gini", "min_data": min_data, "features": None,
                       "features_per_node": k, "seed": seed, "round": 0}
              for t in range(n_trees)}
    depth = {t: max_depth for t in range(n_trees)}

    def stats_fn(block):
        y = np.clip(block.y.astype(np.int64), 0, n_classes - 1)

        def of_tree(slot):
            w = T.poisson_one(T.uniform(block.key, seed, slot)) * (block.role == T.ROLE_TRAIN)
            return [w * (y == c) for c in range(n_classes)], w > 0

        return of_tree

    def leaf_fn(slot, stats):
        total = float(np.sum(stats))
        return (np.asarray(stats) / total).tolist() if total > 0 else [1.0 / n_classes] * n_classes

    grown = T.grow(data, n_classes, stats_fn, list(range(n_trees)), params, leaf_fn, depth)
    data.table.unpersist()
    return [grown[t] for t in range(n_trees)]


def forest_probabilities(bins: np.ndarray, forest: Sequence[T.Tree], n_classes: int) -> np.ndarray:
    total = np.zeros((bins.shape[0], n_classes))
    for tree in forest:
        total += T.tree_values(bins, tree, n_classes)
    return total / max(1, len(forest))


def oob_curve(rows: DataFrame, forest: Sequence[T.Tree], n_features: int, n_classes: int,
              seed: int = 0) -> DataFrame:
    """Out-of-bag rows, accuracy and log loss as trees are added (t = 1..len(forest)).

    Each task accumulates, per row, the summed probabilities of the trees that
    left it out, and emits per-t partial sums; Spark adds them per t.
    """
    n_trees = len(forest)
    compact = [t.compact(n_classes) for t in forest]

    def partial(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            role = batch.column("_role").to_numpy(zero_copy_only=False)
            keep = role == T.ROLE_TRAIN
            if not keep.any():
                continue
            bins = T._list_matrix(batch.column("_bins"), n_features, np.int64)[keep]
            y = batch.column("_y").to_numpy(zero_copy_only=False).astype(np.int64)[keep]
            keys = batch.column("_key").to_numpy(zero_copy_only=False)[keep]
            acc = np.zeros((len(y), n_classes))
            seen = np.zeros(len(y), dtype=bool)
            rows_t, correct_t, loss_t = [], [], []
            for t, arrays in enumerate(compact):
                out_of_bag = T.poisson_one(T.uniform(keys, seed, t)) == 0
                if out_of_bag.any():
                    acc[out_of_bag] += arrays[4][T.route(bins[out_of_bag], arrays)]
                    seen |= out_of_bag
                s = acc[seen]
                probs = s / s.sum(axis=1, keepdims=True)
                truth = y[seen]
                pred = np.argmax(probs, axis=1)
                p_true = np.clip(probs[np.arange(len(truth)), truth], 1e-15, 1 - 1e-15)
                rows_t.append(int(seen.sum()))
                correct_t.append(int((pred == truth).sum()))
                loss_t.append(float(-np.log(p_true).sum()))
            yield pa.RecordBatch.from_pydict({
                "num_trees": pa.array(np.arange(1, n_trees + 1), pa.int32()),
                "rows": pa.array(rows_t, pa.int64()), "correct": pa.array(correct_t, pa.int64()),
                "loss": pa.array(loss_t, pa.float64())})

    sums = (rows.mapInArrow(partial, "num_trees int, rows long, correct long, loss double")
            .groupBy("num_trees").agg(F.sum("rows").alias("oob_rows"),
                                      F.sum("correct").alias("correct"), F.sum("loss").alias("loss")))
    return sums.select("num_trees", "oob_rows",
                       F.try_divide(F.col("correct").cast("double"), F.col("oob_rows")).alias("oob_accuracy"),
                       F.try_divide(F.col("loss"), F.col("oob_rows")).alias("oob_log_loss")
                       ).orderBy("num_trees")
