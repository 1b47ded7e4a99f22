"""Shared pipeline stages, each materialised once per session and input folder.

Jobs downstream of ingestion, scoring and enrichment read these stages as
written tables rather than recomputing the chain: a written table cuts the
lineage (a lost executor recomputes from files, not from the raw panel), and a
file scan gives every row a stable ``row_id``.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import enrich as enrich_ops
from ..operators.ensemble import Ensemble, load_ensemble
from ..operators.fill import fill_gaps
from ..operators.score import score_with_ensemble
from ..sources import panel
from ..workspace import input_stamp, read_table, table_path

_LOCK = threading.RLock()
_WRITTEN: dict[tuple[str, str, str], str] = {}
_ENSEMBLES: dict[tuple[str, str, str], Ensemble] = {}
_FEATURES: dict[tuple[str, str, str], list[str]] = {}


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, f"{data_dir}:{input_stamp(spark, data_dir)}", name)


def materialise(spark: SparkSession, data_dir: str, name: str, build, partition_by: str | None = None) -> DataFrame:
    """Write ``build()`` under the stage's path once per session; return the written table."""
    key = _key(spark, data_dir, name)
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            # One folder per session: a run never rewrites another run's stages.
            path = table_path(spark, data_dir, f"stages/{spark.sparkContext.applicationId}/{input_stamp(spark, data_dir)}/{name}")
            df = build()
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
            _WRITTEN[key] = path
    df = spark.read.parquet(path)
    return df


def ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    """The fixed ensembles of ``tree_nodes``, loaded to the driver once (size-checked)."""
    key = _key(spark, data_dir, "tree_nodes")
    with _LOCK:
        if key not in _ENSEMBLES:
            _ENSEMBLES[key] = load_ensemble(read_table(spark, data_dir, "tree_nodes"))
        return _ENSEMBLES[key]


def similarity_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Features flagged for similarity in ``feature_dim``, in position order (read once)."""
    key = _key(spark, data_dir, "similarity_features")
    with _LOCK:
        if key not in _FEATURES:
            dims = read_table(spark, data_dir, "feature_dim").where(F.col("in_similarity")).orderBy("position")
            _FEATURES[key] = [r["feature"] for r in dims.select("feature").collect()]
        return list(_FEATURES[key])


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.read_raw_panel(spark, f"{data_dir.rstrip('/')}/swing_panel.parquet")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested panel: typed keys, unreadable keys dropped, non-finite features null."""
    df = materialise(spark, data_dir, "clean", lambda: panel.clean_panel(raw_panel(spark, data_dir)), "year")
    return df.select(*spec.CLEAN_COLUMNS)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-feature rows with three ensemble predictions and indices, plus ``row_id``."""
    ens = ensemble(spark, data_dir)

    def build():
        return score_with_ensemble(clean(spark, data_dir), ens).withColumn(
            "row_id", F.monotonically_increasing_id()
        )

    df = materialise(spark, data_dir, "scored", build)
    return df.select(*spec.SCORED_COLUMNS, "row_id")


def enrichment(spark: SparkSession, data_dir: str, mode: str = "expand", scope: str = "global") -> enrich_ops.EnrichStages:
    """Enrichment stage by stage; the frames after name fallback and gap fill are written tables.

    Writing them once lets the coverage report, the strict variant and the
    per-entity fill read tables instead of recomputing the joins and fills.
    """
    crosswalk = read_table(spark, data_dir, "id_crosswalk")
    batting = read_table(spark, data_dir, "batting_roster")
    pitching = read_table(spark, data_dir, "pitching_roster")
    fallback = read_table(spark, data_dir, "fallback_roster")
    base = scored(spark, data_dir).drop("row_id")
    columns = list(spec.SCORED_COLUMNS) + ["team", "age"]

    def id_join() -> DataFrame:
        roster = enrich_ops.period_scan(base.select("year"), batting, pitching)
        return enrich_ops.attach_roster(base, crosswalk, roster)

    named = materialise(
        spark, data_dir, f"named_{mode}", lambda: enrich_ops.attach_fallback(id_join(), fallback, mode)
    ).select(*columns)
    filled = materialise(
        spark,
        data_dir,
        f"filled_{mode}_{scope}",
        lambda: fill_gaps(named, ["team", "age"], scope=scope).withColumn("row_id", F.monotonically_increasing_id()),
    ).select(*columns, "row_id")
    final = enrich_ops.replace_sentinels(enrich_ops.drop_incomplete(filled))
    return enrich_ops.EnrichStages(id_join(), named, filled, final)


def enriched(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The enriched panel (namesakes multiply rows and gaps fill across hitters by default), with ``row_id``."""
    plan = enrichment(spark, data_dir, "strict" if strict else "expand", "entity" if strict else "global")
    return plan.final.select(*spec.ENRICHED_COLUMNS, "row_id")
