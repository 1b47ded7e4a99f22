"""Leaderboard helpers, canonical columns, biographies and paging."""

import json
import random

import pytest

from panelscore.operators import report


def test_canonical_columns_rename_and_check(spark):
    df = spark.createDataFrame([(1, " Doe,  Jo ", 30.0, "AAA", 101.0, 99.0, 98.0)],
                               "id long, name string, AGE double, team string, first double, SECOND double, power_index double")
    more = {"swing_index": ("first",), "contact_index": ("missing", "second")}
    out = report.canonical_columns(df, more)
    assert set(out.columns) >= {"Name", "Age", "Team", "swing_index", "contact_index", "power_index"}
    assert "name" not in out.columns
    assert out.first()["Name"] == "Jo Doe"
    with pytest.raises(report.MissingColumnsError) as err:
        report.canonical_columns(df.drop("AGE", "power_index"), more)
    assert err.value.missing == ["Age", "power_index"]


def test_name_search_folds_unicode_case(spark):
    # Made-up names with accented capitals.
    df = spark.createDataFrame([("Élan, Zoë",), ("ÉLAN, Bo",), ("Alan, Cy",), (None,)], "name string")
    for pattern in ("élan", "ÉLAN", "éLaN"):
        got = sorted(r["name"] for r in report.name_search(df, pattern).collect())
        assert got == ["ÉLAN, Bo", "Élan, Zoë"]
    assert report.name_search(df, "").count() == 4


def test_sorted_pages_equal_slices_of_the_sorted_rows(spark):
    rng = random.Random(4)
    data = [(i, rng.choice([None, 7.0, 7.0, rng.random() * 20]), rng.choice([None, "", "é", "b", "a" * rng.randrange(9)])) for i in range(1, 701)]
    rows = spark.createDataFrame(data, "row_num long, v double, s string").repartition(5)
    for column, ascending, page in [(1, True, 1), (1, False, 4), (1, True, 8), (1, False, 14), (2, True, 3), (2, False, 2), (0, False, 7)]:
        known = sorted((r for r in data if r[column] is not None), key=lambda r: r[0])
        order = sorted(known, key=lambda r: r[column], reverse=not ascending) + [r for r in data if r[column] is None]
        got = report.sorted_page(rows, rows.columns[column], ascending, 50, page).orderBy("position").collect()
        assert [r.row_num for r in got] == [r[0] for r in order[50 * page - 50 : 50 * page]]
        assert [r.position for r in got] == list(range(50 * page - 49, 50 * page + 1))
    assert report.sorted_page(rows.limit(0), "v").collect() == []


def test_sorted_page_clamps_and_totals(spark):
    rows = spark.createDataFrame([(i, float(i % 7) if i % 5 else None) for i in range(1, 71)], "row_num long, v double")
    page = report.sorted_page(rows, "v", ascending=True, size=30, page=9).collect()
    assert len(page) == 10 and {r["total_rows"] for r in page} == {70} and {r["total_pages"] for r in page} == {3}
    assert all(r["v"] is None for r in page)  # nulls sort last in either direction
    first = report.sorted_page(rows, "v", ascending=False, size=30, page=0).orderBy("position").collect()
    assert [r["position"] for r in first] == list(range(1, 31))
    assert first[0]["v"] == 6.0


def test_compare_and_player_pages_are_whole(spark, small_dir):
    from panelscore.plans import similarity

    pairs = similarity.compare_pairs(spark, small_dir).collect()
    assert pairs
    for p in pairs:
        assert len(p["features"]) == 9
        assert abs(sum(f["importance"] for f in p["features"]) - 1) < 1e-9
        assert len(p["similarity_drivers"]) == 3 and len(p["difference_drivers"]) == 3
    pages = similarity.player_page(spark, small_dir).collect()
    assert pages and all(len(r["top_contributions"]) == 8 for r in pages)
    assert all(r["neighbors"] is None or len(r["neighbors"]) <= 10 for r in pages)


def test_filters_of_absent_columns_are_skipped(spark):
    df = spark.createDataFrame([(1, 2024, 9), (2, 2025, 9), (3, None, 9)], "id long, year int, swings_competitive int")
    assert [r.id for r in report.cohort_filter(df).collect()] == [2]
    assert report.cohort_filter(df.drop("year")).count() == 3
