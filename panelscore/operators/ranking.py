"""Ranks, percentiles, top-k and row numbers that stay parallel when cohorts are few.

A season is a cohort, and there are only a handful of seasons, so a window
partitioned by season alone would put a whole season into one task. Instead:

* :func:`value_counts` aggregates each cohort to its distinct values (map-side
  combined, so a hot value is one row), sorts these into ranges of about equal
  row counts, takes running sums inside each range and adds offsets from a
  small table of range totals. Counts are exact integers.
* :func:`top_by_rank` filters ``rank() <= k``, which Spark plans as a partial
  ``WindowGroupLimit`` before the shuffle, so only k rows per group and task
  move.
* :func:`number_rows` sorts globally (range partitioned), checkpoints the
  sorted rows, and adds per-partition offsets from a table with one row per
  partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir

def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """One row per group and distinct non-null value with exact order statistics.

    Columns: the group columns, ``value_col``, ``n_below`` (weight of values
    strictly below), ``n_equal`` (weight of equal values) and ``n_group``
    (weight of all non-null values in the group). Weights default to 1; rows
    of weight 0 act as probes that are counted against but add nothing. The
    columns in ``sums`` are added up per value and returned too.
    """
    g, v = list(group_cols), value_col
    checkpoint_dir(df.sparkSession)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    distinct = df.where(F.col(v).isNotNull()).groupBy(*g, v).agg(
        F.sum(weight).cast("long").alias("n_equal"), *[F.sum(c).alias(c) for c in sums]
    )
    # Written once, so that both uses below see the same ranges.
    ranged = distinct.repartitionByRange(*g, v).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*g, "_range").orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range that meet: at most groups + ranges rows.
    totals = ranged.groupBy(*g, "_range").agg(F.sum("n_equal").alias("_total"))
    group = Window.partitionBy(*g)
    offsets = totals.select(
        *g,
        "_range",
        F.coalesce(F.sum("_total").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_total").over(group).alias("n_group"),
    )
    below = F.coalesce(F.sum("n_equal").over(before), F.lit(0))
    return (
        ranged.withColumn("_below", below)
        .join(F.broadcast(offsets), [*g, "_range"])
        .select(*g, v, (F.col("_offset") + F.col("_below")).alias("n_below"), "n_equal", "n_group", *sums)
    )


def attach_counts(df: DataFrame, counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Left-join :func:`value_counts` output back onto rows by group and value."""
    return df.join(counts, [*group_cols, value_col], "left")


def competition_rank_desc(n_group: Column, n_below: Column, n_equal: Column) -> Column:
    """1 + number of values strictly greater (ties share a rank: 1, 2, 2, 4)."""
    return (F.lit(1) + n_group - n_below - n_equal).cast("long")


def average_rank_pct(n_below: Column, n_equal: Column, n: Column) -> Column:
    """(values strictly below + (values equal + 1) / 2) / n."""
    return (n_below + (n_equal + F.lit(1)) / F.lit(2.0)) / n


def top_by_rank(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank within their partition is at most ``k``."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_by_row_number(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each partition in the given total order."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_num") -> DataFrame:
    """Number rows 1..n in a global order without a single-partition window.

    The order should end in columns that make rows distinct unless they are
    exact copies, so that numbers do not depend on partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_partition = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table.
    offsets = per_partition.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_n")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("long"))
        .drop("_mid", "_pid", "_off")
    )
