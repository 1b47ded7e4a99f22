"""Gap filling of attribute columns in entity order, without hot-entity windows.

Rows of an entity are ordered by period, batting side (nulls first), load time
and finally the filled columns themselves (nulls first). A null value takes
the nearest earlier non-null value of the same entity; failing that, the
nearest later one, either of the same entity (``scope="entity"``) or of any
later row in the global entity order (``scope="global"``).

One entity may hold a large share of all rows (the placeholder id 0 does), so
no window is partitioned by entity alone:

1. rows are sorted into ranges of about equal row counts, which may cut an
   entity, or rows that are all alike, anywhere; they are filled inside the
   part of each entity that lies in one range;
2. the first and last known values of these parts form a small table, whose
   per-entity windows carry values from part to part;
3. for the global scope, each entity's first known value is carried backward
   across the entities of its range, and then across ranges, of which there are
   as many as shuffle partitions.

What lies ahead of a row is looked up in reversed order, so that each window only
grows: Spark scans a frame that ends with its partition anew for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir


def fill_gaps(
    df: DataFrame,
    fill_cols: Sequence[str],
    entity: str = "id",
    period: str = "year",
    side: str = "side",
    loaded_at: str = "loaded_at",
    scope: str = "entity",
) -> DataFrame:
    """Forward then backward fill of ``fill_cols``; see the module docstring."""
    if scope not in ("entity", "global"):
        raise ValueError("scope must be 'entity' or 'global'")
    checkpoint_dir(df.sparkSession)
    cols, order = list(fill_cols), [period, side, loaded_at, *fill_cols]
    numbered = df.withColumn("_copy", F.monotonically_increasing_id())
    # Written once, so that every use below sees the same ranges.
    rows = numbered.repartitionByRange(entity, *order, "_copy").drop("_copy").withColumn("_range", F.spark_partition_id()).checkpoint()

    def known(value: str, *by: str) -> F.Column:
        """``value`` with what it is ordered by, or null where it is unknown."""
        return F.when(F.col(value).isNotNull(), F.struct(*[F.col(c).alias(f"by_{c}") for c in by], F.col(value).alias("known")))

    parts = rows.groupBy(entity, "_range").agg(
        *[F.min(known(c, *order)).getField("known").alias(f"_first_{c}") for c in cols],
        *[F.max(known(c, *order)).getField("known").alias(f"_last_{c}") for c in cols],
    )
    of_entity = Window.partitionBy(entity).rowsBetween(Window.unboundedPreceding, -1)
    earlier, later = of_entity.orderBy("_range"), of_entity.orderBy(F.desc("_range"))
    carried = parts.select(
        entity,
        "_range",
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_earlier_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_later_{c}") for c in cols],
    )
    if scope == "global":
        carried = carried.join(_next_entities(parts, cols, entity, known), entity, "left")

    in_part = Window.partitionBy(entity, "_range").rowsBetween(Window.unboundedPreceding, 0)
    so_far = in_part.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    from_here = in_part.orderBy(*[F.col(c).desc_nulls_last() for c in order])
    near = {f"_back_{c}": F.last(c, ignorenulls=True).over(so_far) for c in cols}
    near |= {f"_ahead_{c}": F.last(c, ignorenulls=True).over(from_here) for c in cols}
    sources = ["_back", "_earlier", "_ahead", "_later"] + ["_next"] * (scope == "global")
    filled = {c: F.coalesce(*[F.col(f"{source}_{c}") for source in sources]) for c in cols}
    return rows.withColumns(near).join(carried, [entity, "_range"], "left").withColumns(filled).select(*df.columns)


def _next_entities(parts: DataFrame, cols: Sequence[str], entity: str, known) -> DataFrame:
    """Per entity, the first known value of the nearest later entity that has one."""
    # An entity counts to the last range it lies in, so ranges keep the order of entities.
    entities = parts.groupBy(entity).agg(
        F.max("_range").alias("_at"), *[F.min(known(f"_first_{c}", "_range")).getField("known").alias(f"_own_{c}") for c in cols]
    )
    following = Window.partitionBy("_at").orderBy(F.desc(entity)).rowsBetween(Window.unboundedPreceding, -1)
    ranges = entities.groupBy("_at").agg(*[F.min(known(f"_own_{c}", entity)).getField("known").alias(f"_of_range_{c}") for c in cols])
    # One row per range.
    after = Window.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = ranges.select("_at", *[F.last(f"_of_range_{c}", ignorenulls=True).over(after).alias(f"_beyond_{c}") for c in cols])
    inside = entities.select(entity, "_at", *[F.last(f"_own_{c}", ignorenulls=True).over(following).alias(f"_inside_{c}") for c in cols])
    return inside.join(F.broadcast(beyond), "_at").select(
        entity, *[F.coalesce(f"_inside_{c}", f"_beyond_{c}").alias(f"_next_{c}") for c in cols]
    )
