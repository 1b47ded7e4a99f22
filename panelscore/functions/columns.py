"""Scalar column expressions: key parsing, non-finite cleaning, names, weights, rounding.

Every function returns a native ``Column`` so it stays inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separators \x1c-\x1f.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_RUNS = rf"(?U){_WS}+"

# A finite decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, tabs included."""
    return F.regexp_replace(_col(c), _STRIP, "")


def collapse_spaces(c: str | Column) -> Column:
    """Every run of white space becomes one space, and the ends are stripped."""
    return strip(F.regexp_replace(_col(c), _RUNS, " "))


def truncated_number(c: str | Column, type_name: str = "bigint") -> Column:
    """Parse text as a decimal number truncated toward zero; null when it does not parse.

    ``'2024.7'`` gives 2024 and ``'123456.0'`` gives 123456; ``'n/a'``, ``''``,
    ``'20 24'`` and ``'NaN'`` give null, as does a value out of range.
    """
    s = strip(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    return F.when(s.rlike(_DECIMAL), F.when(whole.isin("", "+", "-"), "0").otherwise(whole).try_cast(type_name))


def finite_or_null(c: str | Column) -> Column:
    """Keep finite doubles; NaN, +inf and -inf become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def sample_weight(c: str | Column) -> Column:
    """``sqrt(max(volume, 0))``; a null volume gives a null weight."""
    x = _col(c)
    return F.when(x.isNotNull(), F.sqrt(F.greatest(x.cast("double"), F.lit(0.0))))


def match_name(c: str | Column) -> Column:
    """``'Last, First'`` becomes ``'First Last'``: strip, split at the first comma, strip both parts."""
    s = strip(c)
    parts = F.split(s, ",", 2)
    flipped = F.concat(strip(F.element_at(parts, 2)), F.lit(" "), strip(F.element_at(parts, 1)))
    return F.when(s.contains(","), flipped).otherwise(s)


def display_name(c: str | Column) -> Column:
    """Display form: the match form stripped; a comma-free name has white-space runs collapsed."""
    s = strip(c)
    return F.when(s.contains(","), strip(match_name(s))).otherwise(collapse_spaces(s))


def reverse_name(c: str | Column) -> Column:
    """Split at every comma-space, reverse the pieces and join them with one space."""
    x = _col(c)
    return F.when(x.contains(","), F.array_join(F.reverse(F.split(x, ", ")), " ")).otherwise(x)


def round_half_even(c: str | Column, places: int) -> Column:
    """Half-even rounding on the decimal value, so 2.675 gives 2.68 and 1.005 gives 1.0."""
    return F.bround(_col(c), places)


def null_safe_clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (``greatest`` and ``least`` skip nulls)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def asc_nulls_last(c: str | Column, name: str) -> list[Column]:
    """Ordering fields that sort ascending with nulls after every value."""
    x = _col(c)
    return [x.isNull().alias(f"{name}__null"), x.alias(name)]


def asc_nulls_first(c: str | Column, name: str) -> list[Column]:
    """Ordering fields that sort ascending with nulls before every value."""
    x = _col(c)
    return [x.isNotNull().alias(f"{name}__null"), x.alias(name)]


def desc_timestamp(c: str | Column, name: str) -> Column:
    """A long that sorts ascending when the timestamp sorts descending."""
    return (-F.unix_micros(_col(c))).alias(name)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (statistics, bounds) to every row of ``df``.

    A broadcast equi-join on a constant key: the attached side has exactly one
    row, so nothing is multiplied.
    """
    key = "__one_row_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, "inner")
        .drop(key)
    )
