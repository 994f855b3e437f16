"""Planted-signal and invariant tests of the trainers, searches and monitors."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.models import boosting as B
from eventide.models import forest as RF
from eventide.models import trees as T
from eventide.operators import monitor as M
from eventide.plans import tumour


def _planted(spark, n=400, seed=3):
    # Made-up rows: the label is planted on x1; x2 is noise with some NULLs.
    rng = np.random.default_rng(seed)
    x1, x2 = rng.random(n), rng.random(n)
    rows = [(i, float(a), None if i % 17 == 0 else float(b), int(a > 0.5), int(a * 3))
            for i, (a, b) in enumerate(zip(x1, x2))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y int, k int")


def _cuts(df):
    return {c: [i / 32 for i in range(1, 32)] for c in ("x1", "x2")}


def test_fits_start_from_their_own_training_rows(spark):
    df = _planted(spark)
    fold = (F.col("id") % 2).cast("int")
    label = F.when(fold == 0, 1).otherwise((F.col("id") % 8 == 1).cast("int"))
    rows = B.prepare_rows(df, "id", label, ["x1", "x2"], _cuts(df), fold)
    trials = [B.BoostParams(objective="squared", rounds=1, max_depth=1, holdout_role=held) for held in (0, 1)]
    models, _ = B.fit_boosted(rows, 2, trials, auc_roles=())
    shares = [rows.where(F.col("_role") != held).agg(F.avg("_y")).first()[0] for held in (0, 1)]
    assert shares[0] < 0.5 < shares[1]
    assert [m["base"][0] for m in models] == pytest.approx(shares)


def test_softmax_booster_and_trials_in_one_pass(spark):
    df = _planted(spark)
    rows = B.prepare_rows(df, "id", F.col("k"), ["x1", "x2"], _cuts(df), F.lit(T.ROLE_TRAIN))
    trials = [B.BoostParams(objective="softmax", num_class=3, rounds=3, max_depth=2, eta=0.5),
              B.BoostParams(objective="softmax", num_class=3, rounds=2, max_depth=1, eta=0.3)]
    models, _ = B.fit_boosted(rows, 2, trials)
    assert len(models[0]["trees"]) == 3 and len(models[1]["trees"]) == 2
    scored = B.score_binned(rows, models[0], 2, ["_y"]).collect()
    assert all(abs(sum(r.probs) - 1) < 1e-9 for r in scored)
    acc = np.mean([int(np.argmax(r.probs)) == int(r._y) for r in scored])
    assert acc > 0.9


def test_leaf_budget_is_respected(spark):
    df = _planted(spark)
    rows = B.prepare_rows(df, "id", F.col("y"), ["x1", "x2"], _cuts(df), F.lit(T.ROLE_TRAIN))
    models, _ = B.fit_boosted(rows, 2, [B.BoostParams(rounds=2, max_depth=0, num_leaves=3)])
    for round_trees in models[0]["trees"]:
        assert len(round_trees[0]["leaves"]) <= 3


def test_forest_and_out_of_bag_curve(spark):
    df = _planted(spark)
    role = F.lit(T.ROLE_TRAIN)
    rows = B.prepare_rows(df, "id", F.col("k"), ["x1", "x2"], _cuts(df), role).persist()
    forest = RF.fit_forest(rows, 2, 3, n_trees=12, max_depth=4, features_per_node=2, seed=1)
    curve = RF.oob_curve(rows, forest, 2, 3, seed=1).collect()
    counts = [r.oob_rows for r in curve]
    assert counts == sorted(counts) and curve[-1].oob_accuracy > 0.9


def test_distances(spark):
    a = spark.createDataFrame([("f", "x", 0.5), ("f", "y", 0.5), ("n", "1", 1.0)],
                              "feature string, bin string, share double")
    same = M.distance_between(a, a, [], ["n"]).collect()
    assert all(abs(r.distance) < 1e-12 for r in same)
    b = spark.createDataFrame([("f", "z", 1.0), ("n", "2", 1.0)], "feature string, bin string, share double")
    c = spark.createDataFrame([("f", "w", 1.0), ("n", "3", 1.0)], "feature string, bin string, share double")
    far = {r.feature: r.distance for r in M.distance_between(b, c, [], ["n"]).collect()}
    assert math.isclose(far["f"], 1.0) and math.isclose(far["n"], 1.0)


def test_correlation_merges_many_partitions(spark):
    from eventide.operators.profile import correlation_matrix
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    rows = [(float(a), float(a * 2 + b), None if i % 7 == 0 else float(b))
            for i, (a, b) in enumerate(zip(x, rng.normal(size=500)))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    many = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df.repartition(90), ["a", "b", "c"]).collect()}
    one = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df.coalesce(1), ["a", "b", "c"]).collect()}
    assert all(abs(many[k] - one[k]) < 1e-9 for k in one)
    assert abs(one[("a", "b")] - np.corrcoef(x, [r[1] for r in rows])[0, 1]) < 1e-9


def test_bucketizer_bins_match_linear_bins(spark):
    # Made-up values with NULL, NaN, ties on cuts and values beyond both ends.
    df = spark.createDataFrame([(1, 0.5, 1.0), (2, 1.0, None), (3, float("nan"), 7.0),
                                (4, -9.0, 2.5), (5, 99.0, 3.0)], "id long, a double, b double")
    cuts = {"a": [0.0, 1.0, 2.0], "b": [], "c": []}
    df = df.withColumn("c", F.lit(None).cast("double"))
    fast = {r.id: list(r._bins) for r in T.with_bins(df, ["a", "b", "c"], cuts, ["id"]).collect()}
    slow = {r.id: list(r.bins) for r in
            df.select("id", T.bins_array(["a", "b", "c"], cuts).alias("bins")).collect()}
    assert fast == slow


def test_plans_of_many_binned_features_stay_short(spark):
    names = [f"x{i}" for i in range(60)]
    df = spark.range(3).select("id", *[F.col("id").cast("double").alias(c) for c in names])
    binned = T.with_bins(df, names, dict.fromkeys(names, [0.5, 1.5]), ["id"])
    assert {r.id: list(r._bins) for r in binned.collect()} == {i: [i + 1] * 60 for i in range(3)}
    assert "CASE WHEN" not in binned._jdf.queryExecution().executedPlan().toString()


def test_best_leaf_of_the_whole_tree_splits_next(spark):
    # Made-up rows: the first split sets half the rows apart; all further gains are on their side, two levels deep.
    rows = [(i, i / 64.0, float(i >= 32) * (10 + 4 * (i >= 48) + 2 * (i >= 56))
             + float(8 <= i < 12) * 0.5) for i in range(64)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    prepared = B.prepare_rows(df, "id", F.col("y"), ["x"], {"x": [i / 64 for i in range(1, 64)]}, F.lit(T.ROLE_TRAIN))
    params = B.BoostParams(objective="squared", rounds=1, max_depth=0, num_leaves=4, reg_lambda=0.0)
    models, _ = B.fit_boosted(prepared, 1, [params], auc_roles=())
    tree = models[0]["trees"][0][0]
    assert set(tree["internal"]) == {"0", "2", "6"}
    assert set(tree["leaves"]) == {"1", "5", "13", "14"}


def test_splits_follow_gain_once_all_leaves_are_searched():
    def split(gain):
        return {"feature": 0 if gain else -1, "gain": gain}
    found = {0: split(9.0)}
    assert T.choose_splits({}, 3, 4) == ([], [0])
    assert T.choose_splits(found, 3, 4) == ([0], [1, 2])
    found |= {1: split(2.0), 2: split(5.0)}
    assert T.choose_splits(found, 3, 4) == ([0, 2, 1], [5, 6])
    found |= {5: split(3.0), 6: split(0.0)}
    assert T.choose_splits(found, 3, 4) == ([0, 2, 5], [])
    assert T.choose_splits(found, 2, None) == ([0, 2, 1], [])


def test_margins_do_not_depend_on_checkpoints(spark):
    df = _planted(spark)
    rows = B.prepare_rows(df, "id", F.col("y"), ["x1", "x2"], _cuts(df), F.lit(T.ROLE_TRAIN))
    often, seldom = (B.fit_boosted(rows, 2, [B.BoostParams(rounds=4, max_depth=2)], checkpoint_every=n)[1]
                     for n in (2, 10))
    assert [h[4] for h in often] == pytest.approx([h[4] for h in seldom], rel=1e-12)


def test_rounds_on_small_tables_take_few_jobs(spark):
    df = _planted(spark)
    rows = B.prepare_rows(df, "id", F.col("k"), ["x1", "x2"], _cuts(df), F.lit(T.ROLE_TRAIN)).persist()
    jobs = []
    for rounds in (1, 4):
        spark.sparkContext.setJobGroup(f"boost-{rounds}", "boosting rounds")
        B.fit_boosted(rows, 2, [B.BoostParams(objective="squared", rounds=rounds, max_depth=6)], auc_roles=())
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boost-{rounds}")))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] - jobs[0] <= 3 * 4


def test_large_tables_use_every_core(spark, monkeypatch):
    df = _planted(spark)
    rows = B.prepare_rows(df, "id", F.col("y"), ["x1", "x2"], _cuts(df), F.lit(T.ROLE_TRAIN))
    n = df.count()
    assert T.row_blocks(rows, n, 2).tasks == 1
    monkeypatch.setattr(T, "CELLS_PER_TASK", 2 * n - 1)
    assert T.row_blocks(rows, n, 2).tasks == spark.sparkContext.defaultParallelism


def test_trees_read_only_rows_that_count(spark, monkeypatch):
    df = _planted(spark).withColumn("flag", (F.col("id") % 10 == 0).cast("double"))
    role = F.when(F.col("id") % 2 == 1, T.ROLE_VALID).otherwise(T.ROLE_TRAIN)
    rows = B.prepare_rows(df, "id", F.col("y"), ["x1", "x2", "flag"], _cuts(df) | {"flag": [0.5]}, role)
    trial, n_read, grow = B.BoostParams(rounds=2, max_depth=3, subsample=0.5), [], T.grow
    whole = B.fit_boosted(rows, 3, [trial])[1]

    def counting(data, *rest):
        n_read.append(data.table.agg(F.sum(F.length("roles") / 4)).first()[0])
        return grow(data, *rest)

    monkeypatch.setattr(T, "grow", counting)
    monkeypatch.setattr(T, "CELLS_PER_TASK", 300)
    history = B.fit_boosted(rows, 3, [trial])[1]
    assert max(n_read) < 0.35 * df.count()
    assert [h[4] for h in history] == pytest.approx([h[4] for h in whole], rel=1e-9)


def test_trees_share_the_rows_they_have_in_common():
    bins = np.array([[1, 2, 3, 1], [1, 1, 2, 1]], dtype=np.uint16)
    columns = (np.arange(4), np.zeros(4, np.int32), np.zeros(4), bins, np.zeros(4))
    block = T.Block([pa.scalar(c.tobytes(), pa.binary()) for c in columns], 2)
    layout = T.BinLayout(np.array([0, 4, 7]), [-1, 1])
    mask = np.array([True, False, True, True])
    counted = block.counted(mask, layout)
    assert block.counted(mask, layout) is counted and block.counted(~mask, layout) is not counted
    assert (counted.rows.tolist(), counted.bins[0].tolist()) == ([0, 2, 3], [1, 3, 1])
    assert (counted.rare_rows.tolist(), counted.rare_bins.tolist()) == ([1], [2])


def test_split_tumour_rows_are_worked_out_once(spark, tmp_path, monkeypatch):
    ids = spark.range(60)
    values = [(F.col("id") * (i + 1) % 17).cast("double").alias(c) for i, c in enumerate(tumour.FEATURES)]
    ids.select(F.col("id").alias("sample_id"), *values).write.parquet(f"{tmp_path}/tumour_features.parquet")
    ids.select(F.col("id").alias("sample_id"), (F.col("id") % 2).alias("diagnosis")).write.parquet(
        f"{tmp_path}/tumour_labels.parquet")
    monkeypatch.setattr(tumour, "LEAFWISE", replace(tumour.LEAFWISE, rounds=1))
    assert tumour.fit_leafwise(spark, str(tmp_path))[0].is_cached


def test_only_paths_to_open_leaves_are_searched():
    found = {n: {"feature": 0, "thr": t} for n, t in ((0, 4), (1, 2), (2, 6), (5, 5))}
    tree = T._open_tree(found, [11, 12])
    assert (set(tree.internal), set(tree.leaves), set(tree.pending)) == ({0, 2, 5}, {1, 6}, {11, 12})
    bins, arrays = np.arange(9).reshape(-1, 1), tree.compact(1)
    assert arrays[5][T.route(bins, arrays)].tolist() == [1, 1, 1, 1, 1, 11, 12, 6, 6]
    assert arrays[5][T.route(bins, arrays, np.array([8, 5, 0]))].tolist() == [6, 11, 1]
