"""Reports on contributions, each worked out again from the contributions of every row."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelscore import spec
from panelscore.plans import explain, reports, similarity, stages

KEY = ("id", "year", "side", "loaded_at", "model")


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture(scope="module")
def dims(spark, folder):
    return {row.feature: row for row in spark.read.parquet(f"{folder}/feature_dim.parquet").collect()}


@pytest.fixture(scope="module")
def points(spark, folder):
    return explain.explain_panel(spark, folder).collect()


def test_labels_of_features(spark, folder, points, dims):
    got = Counter(map(tuple, explain.dimension_lookup(spark, folder).select(*KEY, "feature", "phi", "label", "feature_group").collect()))
    assert got == Counter((*[r[c] for c in KEY], r.feature, r.phi, dims[r.feature].label, dims[r.feature].feature_group) for r in points)


def test_top_features_of_every_row(spark, folder, points, dims):
    by_row = defaultdict(set)  # repeated rows have equal contributions
    for r in points:
        by_row[tuple(r[c] for c in KEY), r.prediction].add((r.feature, r.value, r.phi))
    want = set()
    for (key, _), features in by_row.items():
        if len(features) == 11:
            best = sorted(features, key=lambda f: (-abs(f[2]), dims[f[0]].position))[:8]
            want |= {(*key, rank, feature, dims[feature].label, value, phi) for rank, (feature, value, phi) in enumerate(best, 1)}
    got = explain.top_attributions(spark, folder).collect()
    assert want and want <= set(map(tuple, got)) and len(got) * 11 == len(points) * 8


def test_trend_takes_the_latest_row_of_a_season(spark, folder, dims):
    rows = defaultdict(list)
    for r in explain._enriched_explained(spark, folder).collect():
        rows[r.id, r.year].append(r)
    got = {(r.id, r.year, r.feature): r for r in explain.attribution_trend(spark, folder).collect()}
    assert len(got) == 11 * len(rows)
    for (id_, year), same in rows.items():
        latest = max(r.loaded_at for r in same)
        first = min((r for r in same if r.loaded_at == latest), key=lambda r: (r.side is not None, r.side or "", r.swing_index is None, r.swing_index))
        for i, feature in enumerate(spec.FEATURES):
            found = got[id_, year, feature]
            assert (found.phi, found.feature_group) == (first.phi_swing_index[i], dims[feature].feature_group)


def test_leaderboard_is_the_rounded_profile_of_a_season(spark, folder):
    board = explain.attribution_leaderboard(spark, folder).orderBy("row_num").collect()
    assert [r.row_num for r in board] == list(range(1, len(board) + 1)) and len({r.year for r in board}) == 1
    order = [(r.swing_index is None, -(r.swing_index or 0)) for r in board]
    assert board and order == sorted(order)
    profile = Counter()
    for r in explain.grade_profile(spark, folder).where(F.col("year") == board[0].year).where("age is not null and swings_competitive is not null").collect():
        profile[r.id, r.name, r.pa, *(round(r[f"{f}_grade"], 1) for f in spec.FEATURES)] += 1
    shown = Counter((r.id, r.name, r.pa, *(r[f"{f}_grade"] for f in spec.FEATURES)) for r in board)
    assert (shown - profile).total() <= 0.01 * shown.total()  # ties of binary and decimal rounding


def test_pairs_show_the_contributions_of_both_rows(spark, folder):
    phi = {r.row_id: r.phi_swing_index for r in explain._enriched_explained(spark, folder).collect()}
    pairs = {r.pair_id: r for r in similarity._pairs_both(spark, folder).collect()}
    importance = {(r.pair_id, r.feature): r.importance for r in similarity.pair_importance(spark, folder).collect()}
    got = similarity.pair_attributions(spark, folder).collect()
    assert len(got) == 9 * len(pairs) > 0
    for r in got:
        i, pair = spec.FEATURES.index(r.feature), pairs[r.pair_id]
        assert (r.phi_a, r.phi_b, r.importance) == (phi[pair.row_a][i], phi[pair.row_b][i], pytest.approx(importance[r.pair_id, r.feature]))
        assert r.importance_share == pytest.approx(r.importance)  # weights of a pair sum to one


def test_leaderboard_searches_names_as_stored(spark, folder):
    rows = stages.enriched(spark, folder).where("name like '%, %'").select("name", "year").first()
    stored = rows.name[: rows.name.index(",") + 3]
    board = reports.leaderboard(spark, folder, season=rows.year, pattern="^" + stored).collect()
    assert all(r.name.lower().startswith(stored.lower()) for r in board)
    every = reports.leaderboard(spark, folder, season=rows.year).collect()
    assert len(board) == sum((r.name or "").lower().startswith(stored.lower()) for r in every)
