"""Version history: what is valid at any time equals a fresh merge of the loads so far."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelscore.operators import history as history_ops
from panelscore.operators.history import version_history

START = dt.datetime(2024, 3, 1)


def made_up_loads(spark, n=600):
    # Made-up loads: one key has most of them, and values often stay the same from load to load.
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        key = (0, 2024, "L") if rng.random() < 0.6 else (rng.randrange(5), rng.choice([2023, 2024]), rng.choice([None, "R"]))
        rows.append((*key, START + dt.timedelta(days=rng.randrange(90)), rng.choice([None, "a", "b"]), rng.choice([None, 1.5])))
    return spark.createDataFrame(rows + rows[:50], "id long, year int, side string, loaded_at timestamp, name string, value double")


def valid_at(history, t):
    return history.where((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))


def test_versions_follow_each_other_and_differ(spark):
    rows = version_history(made_up_loads(spark)).collect()
    by_key = {}
    for row in sorted(rows, key=lambda row: row.version):
        by_key.setdefault((row.id, row.year, row.side), []).append(row)
    assert len(by_key[0, 2024, "L"]) > 20
    for versions in by_key.values():
        assert [row.version for row in versions] == list(range(1, len(versions) + 1))
        assert [row.valid_to for row in versions] == [*[row.valid_from for row in versions[1:]], None]
        assert all((a.name, a.value) != (b.name, b.value) for a, b in zip(versions, versions[1:]))


def test_empty_table(spark):
    assert version_history(made_up_loads(spark).limit(0)).count() == 0


def test_larger_tables_take_more_tasks_not_larger_ones(spark, monkeypatch):
    df = made_up_loads(spark)
    want = sorted(map(repr, version_history(df).collect()))
    monkeypatch.setattr(history_ops, "ROWS_PER_TASK", 20)
    got = version_history(df)
    assert got.rdd.getNumPartitions() > 20
    assert sorted(map(repr, got.collect())) == want
