"""The raw swing panel: declared schema, typed ingestion and its quarantine.

The raw export carries ``id`` and ``year`` as text. Ingestion parses both
(strip, finite decimal, truncate toward zero), nulls non-finite features and
keeps every other column as it is. Rows whose keys do not parse go to a
quarantine table with the reason, so ingested plus quarantined rows always
add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import finite_or_null, truncated_number

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("pa", T.LongType()),
        T.StructField("bip", T.LongType()),
        T.StructField("swings_competitive", T.LongType()),
        T.StructField("batted_ball_events", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in spec.FEATURES],
        *[T.StructField(t, T.DoubleType()) for t in spec.TARGETS],
        T.StructField("batter_run_value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        *[f for f in RAW_SCHEMA.fields if f.name not in ("id", "year")],
    ]
)

QUARANTINE_COLUMNS = ("raw_id", "raw_year", "name", "loaded_at", "reason")


def read_raw_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw panel with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "_id": truncated_number("id", "bigint"),
            "_year": truncated_number("year", "int"),
        }
    )


def clean_panel(raw: DataFrame) -> DataFrame:
    """Typed keys, unreadable keys dropped, non-finite features nulled. Rows are not deduplicated."""
    parsed = _parsed(raw).where(F.col("_id").isNotNull() & F.col("_year").isNotNull())
    cols = []
    for name in spec.CLEAN_COLUMNS:
        if name == "id":
            cols.append(F.col("_id").alias("id"))
        elif name == "year":
            cols.append(F.col("_year").alias("year"))
        elif name in spec.FEATURES:
            cols.append(finite_or_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return parsed.select(*cols)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that ingestion rejects, with ``bad_id`` (null included) or else ``bad_year``."""
    parsed = _parsed(raw).where(F.col("_id").isNull() | F.col("_year").isNull())
    return parsed.select(
        F.col("id").alias("raw_id"),
        F.col("year").alias("raw_year"),
        "name",
        "loaded_at",
        F.when(F.col("_id").isNull(), F.lit("bad_id")).otherwise(F.lit("bad_year")).alias("reason"),
    )


def complete_features(df: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Rows with every listed feature present."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)
