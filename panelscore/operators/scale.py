"""Index scaling and z-scores.

``plus_scale`` turns a prediction into an index with mean 100 and sample
standard deviation 10. Statistics come from one aggregate (one row for the
whole table, or one row per cohort) joined back, so the scan is never funnelled
through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import with_one_row


def index_value(prediction: Column, mean: Column, sd: Column) -> Column:
    """A prediction as an index with mean 100 and standard deviation 10; null if the deviation is 0 or null."""
    return F.when(sd != 0, F.lit(100.0) + F.lit(10.0) * (prediction - mean) / sd)


def plus_scale(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    cohort: Sequence[str] = (),
) -> DataFrame:
    """Add ``index = 100 + 10 * (p - mean) / sd`` for each ``(prediction, index)`` pair.

    Mean and sample SD are over the non-null predictions of the cohort (the
    whole table when ``cohort`` is empty), repeats counted. A null prediction,
    or an SD that is 0 or null, gives a null index.
    """
    aggs = []
    for pred, idx in columns:
        aggs += [F.avg(pred).alias(f"_m_{idx}"), F.stddev_samp(pred).alias(f"_s_{idx}")]
    cohort = list(cohort)
    if cohort:
        stats = df.groupBy(*cohort).agg(*aggs)
        joined = df.join(stats, cohort, "left")
    else:
        # One row: a broadcast of bounded size.
        joined = with_one_row(df, df.agg(*aggs))
    out = joined.withColumns(
        {
            idx: index_value(F.col(pred), F.col(f"_m_{idx}"), F.col(f"_s_{idx}")) for pred, idx in columns
        }
    )
    return out.drop(*[c for pred, idx in columns for c in (f"_m_{idx}", f"_s_{idx}")])


def scale_stats(df: DataFrame, columns: Sequence[str], cohort: Sequence[str] = ()) -> DataFrame:
    """Mean and sample SD of each column, per cohort or for the whole table."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return df.groupBy(*cohort).agg(*aggs) if cohort else df.agg(*aggs)
