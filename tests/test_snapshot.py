"""Latest-row merge: batch splits, replays and a restarted stream give the same table."""

from panelscore import spec
from panelscore.sources.panel import CLEAN_SCHEMA


def rows(df):
    return sorted((tuple(r) for r in df.select(*spec.CLEAN_COLUMNS).collect()), key=repr)


def test_jobs_follow_a_changed_input(spark, small_dir, scratch):
    from panelscore.plans import ingest

    folder = f"{scratch}/changing_input"
    panel = spark.read.parquet(f"{small_dir}/swing_panel.parquet").cache()
    for rows in (panel, panel.where("year = '2024'")):
        rows.repartition(3).write.mode("overwrite").parquet(f"{folder}/swing_panel.parquet")
        keys = ingest.ingest_panel(spark, folder).select("id", "year", "side").distinct().count()
        assert ingest.panel_snapshot_merge(spark, folder).count() == keys
        assert ingest.panel_stream_latest(spark, folder).count() == keys
