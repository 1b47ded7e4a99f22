"""Jobs over the raw panel: ingestion, quarantine, names, weights and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import display_name, match_name, reverse_name, with_one_row
from ..functions.columns import sample_weight as weight_of
from ..operators.history import version_history
from ..operators.snapshot import merge_batch, read_current
from ..sources import panel
from ..streaming.latest import run_until_caught_up
from ..workspace import input_stamp, publish, table_path
from . import stages


def ingest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw panel and write the clean panel by year, and the rows with unreadable keys beside it."""
    raw = stages.raw_panel(spark, data_dir)
    publish(panel.quarantine(raw), data_dir, "panel_quarantine")
    return publish(panel.clean_panel(raw), data_dir, "clean_panel", "year")


def panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose id or year does not parse, with the reason and the original texts."""
    return panel.quarantine(stages.raw_panel(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match, display and reversed forms of every distinct non-null raw name."""
    names = stages.raw_panel(spark, data_dir).select("name").where(F.col("name").isNotNull()).distinct()
    return names.select(
        "name",
        match_name("name").alias("match_name"),
        display_name("name").alias("display_name"),
        reverse_name("name").alias("reverse_name"),
    )


def sample_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model weights of every clean row: square roots of pa and bip, clipped at zero."""
    return stages.clean(spark, data_dir).select(
        *spec.ROW_KEY, "pa", "bip", weight_of("pa").alias("w_pa"), weight_of("bip").alias("w_bip")
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors with missing features replaced by the table mean (0 if never known)."""
    clean = stages.clean(spark, data_dir)
    means = clean.agg(*[F.avg(f).alias(f"_m_{f}") for f in spec.FEATURES])
    # One row of means: a bounded broadcast.
    joined = with_one_row(clean, means)
    x = F.array(*[F.coalesce(F.col(f), F.col(f"_m_{f}"), F.lit(0.0)) for f in spec.FEATURES])
    n_imputed = sum((F.col(f).isNull().cast("int") for f in spec.FEATURES), F.lit(0))
    return joined.select(*spec.ROW_KEY, x.alias("x"), n_imputed.cast("int").alias("n_imputed"))


def panel_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean panel, one load year at a time, into a table of latest rows per key.

    Each batch merges into the versioned target keyed by (id, year, side) and
    rewrites only the seasons and id buckets that it touches; the merge is idempotent, so the final table equals one merge of all rows.
    """
    clean = stages.clean(spark, data_dir)
    target = table_path(spark, data_dir, f"panel_latest_parts/{input_stamp(spark, data_dir)}")
    load_years = [r[0] for r in clean.select(F.year("loaded_at")).distinct().orderBy(1).collect()]
    for y in load_years:
        merge_batch(clean.where(F.year("loaded_at") == y), target)
    return read_current(spark, target, panel.CLEAN_SCHEMA)


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded version of each hitter-season with the time it was valid; written by year."""
    return publish(version_history(stages.clean(spark, data_dir)), data_dir, "panel_history", "year")


def panel_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw panel into a latest-row table with checkpointed, restartable progress."""
    # Progress is tied to the input file as it is now: a replaced file starts a new stream.
    table = f"{data_dir.rstrip('/')}/swing_panel.parquet"
    stamp = _file_stamp(spark, table)
    target = table_path(spark, data_dir, f"panel_stream_parts/{stamp}")
    checkpoint = table_path(spark, data_dir, f"panel_stream_parts_checkpoint/{stamp}")
    # A table is one file among others in the folder, or a folder of part files.
    where = {"source": table} if _is_folder(spark, table) else {"source": data_dir, "file_pattern": "swing_panel.parquet"}
    out = run_until_caught_up(spark, target=target, checkpoint=checkpoint, **where)
    return out.select(*spec.CLEAN_COLUMNS)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _file_stamp(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, as a folder name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return f"len{summary.getLength()}-mtime{fs.getFileStatus(p).getModificationTime()}"
