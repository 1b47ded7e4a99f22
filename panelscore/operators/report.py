"""Leaderboard building blocks: canonical columns, filters, name search, sorting and paging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import display_name, with_one_row
from .ranking import number_rows

# Canonical column names and the names that stand for them, matched ignoring case.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {"Name": ("name",), "Team": ("team",), "Age": ("age",)}

# A page is looked for in about so many ranges of the sort column.
PAGE_RANGES = 32

REQUIRED_COLUMNS = ("Name", "Age", "swing_index", "contact_index", "power_index")


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {self.missing}")


def canonical_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rename alias columns to canonical names (never copy), normalise Name, check requirements.

    ``aliases`` adds to :data:`COLUMN_ALIASES`; the first alias present wins.
    """
    known = {name: [*COLUMN_ALIASES.get(name, ()), *(aliases or {}).get(name, ())] for name in {**COLUMN_ALIASES, **(aliases or {})}}
    present = {c.lower(): c for c in df.columns}
    renames: dict[str, str] = {}
    taken = set(df.columns)
    for canonical, names in known.items():
        if canonical in taken:
            continue
        for alias in names:
            actual = present.get(alias.lower())
            if actual is not None and actual not in renames and actual != canonical:
                renames[actual] = canonical
                break
    out = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in REQUIRED_COLUMNS if c not in out.columns]
    if missing:
        raise MissingColumnsError(missing)
    return out.withColumn("Name", display_name("Name"))


def bounds(df: DataFrame) -> DataFrame:
    """One row: integer age and swing ranges and the default season; null where a column is absent."""
    for name in ("age", "swings_competitive", "year"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("int"))
    return df.agg(
        F.min("age").cast("long").alias("age_min"),
        F.max("age").cast("long").alias("age_max"),
        F.min("swings_competitive").cast("long").alias("swings_min"),
        F.max("swings_competitive").cast("long").alias("swings_max"),
        F.coalesce(
            F.max(F.when(F.col("year") == spec.DEFAULT_SEASON, F.col("year"))), F.max("year")
        ).alias("default_season"),
    )


def cohort_filter(
    df: DataFrame,
    seasons: Sequence[int] | None = None,
    age_range: tuple[float, float] | None = None,
    swing_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Rows whose year is in ``seasons`` (default: the default season) and whose age and
    competitive swings lie in inclusive ranges (default: the table's integer min and max).
    A null age or swing count fails its range even at default bounds. A filter whose column is
    absent is skipped."""
    cols = df.columns
    # One row of bounds: a bounded broadcast.
    joined = with_one_row(df, bounds(df))
    season_ok = F.col("year") == F.col("default_season") if seasons is None else F.col("year").isin(list(seasons))
    a_lo, a_hi = (F.col("age_min"), F.col("age_max")) if age_range is None else map(F.lit, age_range)
    s_lo, s_hi = (F.col("swings_min"), F.col("swings_max")) if swing_range is None else map(F.lit, swing_range)
    checks = {"year": season_ok, "age": F.col("age").between(a_lo, a_hi), "swings_competitive": F.col("swings_competitive").between(s_lo, s_hi)}
    keep = reduce(Column.__and__, [check for name, check in checks.items() if name in cols], F.lit(True))
    return joined.where(F.coalesce(keep, F.lit(False))).select(*cols)


def name_matches(name: Column, pattern: str) -> Column:
    """Case-insensitive (Unicode) regular-expression search; an empty pattern keeps all rows."""
    if not pattern:
        return F.lit(True)
    return F.coalesce(name.rlike("(?iu)" + pattern), F.lit(False))


def name_search(df: DataFrame, pattern: str, name_col: str = "name") -> DataFrame:
    """Rows whose display name contains a match of ``pattern``, with ``display_name`` added."""
    out = df.withColumn("display_name", display_name(name_col))
    return out.where(name_matches(F.col("display_name"), pattern))


def leaderboard_order(score: str) -> list[Column]:
    """Score descending with nulls last, then id, side (nulls first), load time, then every
    remaining column so that numbering never depends on partitioning."""
    return [
        F.col(score).desc_nulls_last(),
        F.col("id").asc(),
        F.col("side").asc_nulls_first(),
        F.col("loaded_at").asc(),
    ]


def leaderboard(
    df: DataFrame,
    season: int | None = None,
    score: str = "swing_index",
    age_range: tuple[float, float] | None = None,
    swing_range: tuple[float, float] | None = None,
    pattern: str = "",
    order: list[Column] | None = None,
) -> DataFrame:
    """Filter a season, sort by a score descending and number the rows from 1; ``pattern`` searches names as stored."""
    if score not in spec.INDEX_COLUMNS:
        raise ValueError(f"score must be one of {spec.INDEX_COLUMNS}")
    kept = cohort_filter(df, None if season is None else [season], age_range, swing_range)
    if pattern:
        kept = kept.where(name_matches(F.col("name"), pattern))
    order = order or leaderboard_order(score)
    tail = [F.col(c).asc_nulls_first() for c in kept.columns]
    return number_rows(kept, order + tail, "row_num")


def sorted_page(
    rows: DataFrame, sort_col: str, ascending: bool = False, size: int = 30, page: int = 1
) -> DataFrame:
    """One page of ``rows`` re-sorted by a typed column (nulls last), ties by ``row_num``.

    ``row_num`` numbers the rows from 1. The page number is clamped to the last page; ``total_rows`` and
    ``total_pages`` are on every row. Some values of the column mark ranges, whose counts tell where the
    page lies; only the rows of its range are sorted. Which values are marks changes the time, not the page.
    """
    if size not in (30, 50, 100, 200):
        raise ValueError("page size must be 30, 50, 100 or 200")
    value = F.col(sort_col)
    total, known = rows.agg(F.count(F.lit(1)), F.count(value)).first()
    pages = -(-total // size)
    first = (max(1, min(page, pages)) - 1) * size
    last = min(first + size, total)

    def ahead(mark) -> Column:
        return value < F.lit(mark) if ascending else value > F.lit(mark)

    step = max(1, total // PAGE_RANGES)  # so there are less than twice as many marks
    marks = [row[0] for row in rows.where(value.isNotNull() & (F.col("row_num") % step == 0)).select(value).distinct().collect()]
    counts = list(zip(rows.agg(*[F.count_if(ahead(mark)) for mark in marks]).first(), marks)) if marks else []
    before, start = max((c for c in counts if c[0] <= first), key=lambda c: c[0], default=(0, None))
    _, end = min((c for c in counts if c[0] >= last), key=lambda c: c[0], default=(total, None))
    near = rows
    if first >= known:
        before, near = known, rows.where(value.isNull())
    else:
        if start is not None:
            near = near.where(F.coalesce(~ahead(start), F.lit(True)))
        if end is not None:
            near = near.where(ahead(end))
    key = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    numbered = number_rows(near, [key, F.col("row_num").asc()], "position").withColumn("position", F.col("position") + F.lit(before))
    return numbered.where((F.col("position") > first) & (F.col("position") <= last)).select(
        "*", F.lit(total).cast("long").alias("total_rows"), F.lit(pages).cast("long").alias("total_pages")
    )
