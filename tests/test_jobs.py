"""Jobs against figures that each test works out for itself from the same tables."""

import json
import math
from collections import Counter, defaultdict

import numpy as np

from eventide.plans import penguins, prep, tumour
from tests.oracle import duck


def test_forest_rows_are_drawn_one_by_one(spark, sf_medium):
    rows = {r.id: r.split for r in prep.forest_random_split_table(spark, sf_medium).collect()}
    n = duck(sf_medium, "SELECT count(DISTINCT id) FROM forest_cover")[1][0][0]
    assert len(rows) == n and set(rows.values()) == {"train", "eval"}
    assert abs(sum(s == "train" for s in rows.values()) - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_forest_split_holds_every_class(spark, sf_medium):
    sizes = defaultdict(int)
    for r in prep.forest_split_sizes_report(spark, sf_medium).collect():
        sizes[r.cover_type] += r.rows
    assert dict(sizes) == dict(duck(sf_medium, """
        SELECT cover_type, count(*) FROM forest_cover
        WHERE slope IS NOT NULL AND hillshade_3pm IS NOT NULL GROUP BY 1""")[1])


def test_each_fuel_row_has_its_origin(spark, sf_medium):
    names = {"Europe": (1.0, 0.0, 0.0), "Japan": (0.0, 1.0, 0.0), "USA": (0.0, 0.0, 1.0), None: (0.0, 0.0, 0.0)}
    rows = prep.fuel_origin_one_hot_table(spark, sf_medium).collect()
    assert rows and all(names[r.origin_name] == (r.origin_europe, r.origin_japan, r.origin_usa) for r in rows)


def test_penguins_are_told_apart(spark, sf_medium):
    rows = penguins.train_random_forest_table(spark, sf_medium).collect()
    assert np.mean([r.species == r.predicted_species for r in rows]) >= 0.9
    assert all(0 <= r.probability <= 1 for r in rows)


def test_tumour_regressor_rounds_its_scores(spark, sf_medium):
    rows = tumour.train_boosted_regressor_table(spark, sf_medium).collect()
    assert all(r.predicted == (r.score > 0.5) for r in rows)
    assert np.mean([r.predicted == r.diagnosis for r in rows]) >= 0.8


def test_user_model_scores_every_row(spark, sf_medium):
    weights = np.array([0.9, 0.05, 0.1, 0.002, 5.0])
    want = {i: 1 / (1 + math.exp(16 - np.nan_to_num(np.array(x, dtype=float)) @ weights)) for i, *x in duck(
        sf_medium, "SELECT sample_id, mean_radius, mean_texture, mean_perimeter, mean_area, mean_smoothness "
                   "FROM tumour_features")[1]}
    got = {r.sample_id: r.prediction for r in tumour.apply_model_fn_table(spark, sf_medium).collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in want)


def test_exported_files_match_the_split(spark, sf_medium):
    split = Counter(r.split for r in prep.tumour_holdout_split_table(spark, sf_medium).collect())
    got = {tuple(r) for r in prep.training_splits_export_report(spark, sf_medium).collect()}
    assert got == {(s, f, n, True) for s, n in split.items() for f in ("features", "labels")} | {
        ("test", "scoring", split["test"], False)}


def distance(one, other, numeric):
    """Jensen-Shannon divergence of two counts of numbers, largest difference of shares of categories."""
    bins = sorted({*one, *other})
    p, q = (np.array([side.get(b, 0) for b in bins], dtype=float) for side in (one, other))
    p, q = p / p.sum(), q / q.sum()
    if not numeric:
        return np.abs(p - q).max()
    m = (p + q) / 2
    return sum(0.5 * (x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q))
