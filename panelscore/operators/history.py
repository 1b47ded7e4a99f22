"""Version history of a snapshot table: when each state of a key was valid.

A key may hold a large share of all rows (the placeholder id does), so no window covers a whole key. Loads are
sorted into ranges of about equal size, which may cut a key anywhere. What a range needs to know of its
neighbours, its last load before and the versions of its first and last key, is one or two rows per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .snapshot import KEY, latest_per_key

#: Rows that one task sorts at most, about, so that its memory does not grow with the table.
ROWS_PER_TASK = 100_000


def version_history(df: DataFrame, key: Sequence[str] = KEY, time_col: str = "loaded_at") -> DataFrame:
    """One row per version of each key, numbered from 1 by ``version``, valid from ``valid_from`` until before ``valid_to``.

    A null in the key is a value of its own. Rows of a key with the same load time are one load, reduced
    to one row as in :func:`~panelscore.operators.snapshot.latest_per_key`. A load that equals the one
    before it in all other columns makes no new version. The last version of a key has no ``valid_to``.
    """
    checkpoint_dir(df.sparkSession)
    values = [c for c in df.columns if c not in (*key, time_col)]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    loads = latest_per_key(df.repartition(tasks, *key, time_col), [*key, time_col], time_col).withColumns({"_key": F.struct(*key), "_state": F.struct(*values)})
    # Written once, so that every use below sees the same ranges.
    rows = loads.repartitionByRange(tasks, *key, time_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    order = [*[F.col(c).asc_nulls_first() for c in key], F.col(time_col).asc_nulls_first()]

    # One row per range: its first and last key, and its last load with that of the range before.
    place = F.struct("_key", time_col)
    ends = rows.groupBy("_range").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"), F.max_by(F.struct("_key", "_state"), place).alias("_load"))
    before = ends.select("_range", F.lag("_load").over(Window.orderBy("_range")).alias("_before"))
    previous = F.coalesce(F.lag(F.struct("_key", "_state")).over(Window.partitionBy("_range").orderBy(*order)), F.col("_before"))
    compared = rows.repartitionByRange(tasks, "_range").join(F.broadcast(before), "_range").withColumn("_same", F.struct("_key", "_state").eqNullSafe(previous))
    versions = compared.where("not _same").drop("_same", "_before", "_state").checkpoint()

    # Keys that begin or end a range may go on in others: two rows per range at most.
    cut = ends.select(F.explode(F.array("_first", "_last")).alias("_key")).distinct()
    parts = versions.join(F.broadcast(cut), "_key", "left_semi").groupBy("_key", "_range").agg(F.count("*").alias("_n"), F.min(time_col).alias("_from"))
    of_key = Window.partitionBy("_key").orderBy("_range")
    around = parts.select(
        "_key",
        "_range",
        F.sum("_n").over(of_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_from").over(of_key).alias("_next"),
    )
    in_part = Window.partitionBy("_range", "_key").orderBy(F.col(time_col).asc_nulls_first())
    return versions.repartitionByRange(tasks, "_range").join(F.broadcast(around), ["_key", "_range"], "left").select(
        *key,
        (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(in_part)).cast("int").alias("version"),
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(in_part), "_next").alias("valid_to"),
        *values,
    )
