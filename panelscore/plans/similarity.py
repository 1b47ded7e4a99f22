"""Jobs for neighbour search and head-to-head comparisons of enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import null_safe_clamp
from ..operators import attribution, cohort
from ..operators.ensemble import phi_column
from ..operators.ranking import attach_counts, value_counts
from ..operators.similarity import approx_nearest, cosine, nearest, nearest_by_bound
from ..sources import bios
from ..workspace import read_table
from . import explain, reports, stages

NEIGHBOR_COLUMNS = (
    "rank",
    "neighbor_id",
    "neighbor_side",
    "neighbor_loaded_at",
    "cosine",
    "shown",
)


def similarity_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Features flagged for similarity in ``feature_dim``, in position order."""
    return stages.similarity_features(spark, data_dir)


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stages.enriched(spark, data_dir)
    cond = F.col("name").isNotNull()
    for f in similarity_features(spark, data_dir):
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def _z(spark: SparkSession, data_dir: str, scope: str = "season") -> DataFrame:
    feats = similarity_features(spark, data_dir)

    def build():
        return cohort.standardize(_complete(spark, data_dir), ["row_id", *spec.ROW_KEY], feats, scope)

    return stages.materialise(spark, data_dir, f"z_{scope}", build)


def standardize(spark: SparkSession, data_dir: str, scope: str = "season") -> DataFrame:
    """Per-season (or pooled) population-SD z-scores of the similarity features."""
    return _z(spark, data_dir, scope).select(*spec.ROW_KEY, "z")


def _tie_break():
    return ["neighbor_id", "neighbor_side", "neighbor_loaded_at"]


def _candidates(z: DataFrame) -> DataFrame:
    return z.select(
        F.col("row_id").alias("cid"),
        "year",
        "z",
        F.col("id").alias("neighbor_id"),
        F.col("side").alias("neighbor_side"),
        F.col("loaded_at").alias("neighbor_loaded_at"),
    )


def _with_shown(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"shown": null_safe_clamp("cosine", 0.0, 1.0), "rank": F.col("rank").cast("int")}
    )


def nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most similar same-season rows of every enriched row (exact; far cells are skipped)."""
    z = _z(spark, data_dir)
    queries = z.select(F.col("row_id").alias("qid"), "year", "z")
    found = nearest_by_bound(queries, _candidates(z), "year", k, tie_break=_tie_break())
    meta = z.select(F.col("row_id").alias("qid"), *spec.ROW_KEY)
    return _with_shown(found.join(meta, "qid")).select(*spec.ROW_KEY, *NEIGHBOR_COLUMNS)


def approx_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate same-season neighbours searched in the nearest pivot cells, exact cosines."""
    z = _z(spark, data_dir)
    queries = z.select(F.col("row_id").alias("qid"), "year", "z")
    found = approx_nearest(queries, _candidates(z), "year", k, tie_break=_tie_break())
    meta = z.select(F.col("row_id").alias("qid"), *spec.ROW_KEY)
    return _with_shown(found.join(meta, "qid")).select(*spec.ROW_KEY, *NEIGHBOR_COLUMNS)


def _card_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    z = _z(spark, data_dir)
    cards = reports.resolve_cards(spark, data_dir)
    wanted = cards.select(F.col("row_id").alias("qid")).distinct()
    queries = z.select(F.col("row_id").alias("qid"), "year", "z").join(wanted, "qid", "left_semi")
    found = nearest(queries, _candidates(z), "year", k, tie_break=_tie_break())
    neighbor_year = z.select(F.col("row_id").alias("cid"), F.col("year").alias("neighbor_year"))
    return _with_shown(
        cards.withColumnRenamed("row_id", "qid").join(found, "qid").join(neighbor_year, "cid")
    )


def neighbors_for_cards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The nearest same-season neighbours of the row each card request resolves to."""
    return _card_neighbors(spark, data_dir, k).select(
        "request_id",
        "rank",
        "neighbor_id",
        "neighbor_year",
        "neighbor_side",
        "neighbor_loaded_at",
        "cosine",
        "shown",
    )


def neighborhood_matrix(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """All pairwise cosines among each card's row (position 0) and its neighbours."""
    z = _z(spark, data_dir).select("row_id", "z")
    cards = reports.resolve_cards(spark, data_dir)
    near = _card_neighbors(spark, data_dir, k)
    members = cards.select("request_id", F.lit(0).alias("pos"), "row_id").unionByName(
        near.select("request_id", F.col("rank").alias("pos"), F.col("cid").alias("row_id"))
    ).join(z, "row_id")
    a = members.select("request_id", F.col("pos").alias("i"), F.col("z").alias("za"))
    b = members.select("request_id", F.col("pos").alias("j"), F.col("z").alias("zb"))
    pairs = a.join(b, "request_id")
    diag = F.when(cosine(F.col("za"), F.col("za")) == 0, F.lit(0.0)).otherwise(F.lit(1.0))
    value = F.when(F.col("i") == F.col("j"), diag).otherwise(cosine(F.col("za"), F.col("zb")))
    return pairs.select("request_id", F.col("i").cast("int"), F.col("j").cast("int"), value.alias("cosine"))


def _pairs_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pair with both slots resolved: row ids and years of a and b."""
    def build():
        slots = reports.resolve_pairs(spark, data_dir)
        a = slots.where(F.col("slot") == "a").select("pair_id", F.col("row_id").alias("row_a"), F.col("year").alias("year_a"))
        b = slots.where(F.col("slot") == "b").select("pair_id", F.col("row_id").alias("row_b"), F.col("year").alias("year_b"))
        return a.join(b, "pair_id").withColumns(
            {"year_lo": F.least("year_a", "year_b"), "year_hi": F.greatest("year_a", "year_b")}
        )

    return stages.materialise(spark, data_dir, "pairs_both", build)


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of the two rows of each comparison, z over all seasons pooled, unclamped."""
    z = _z(spark, data_dir, "all").select("row_id", "z")
    pairs = _pairs_both(spark, data_dir)
    joined = pairs.join(z.toDF("row_a", "za"), "row_a").join(z.toDF("row_b", "zb"), "row_b")
    return joined.select("pair_id", cosine(F.col("za"), F.col("zb"), 1e-12).alias("similarity"))


def _season_pair_members(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Rows of each distinct season pair's cohort, tagged with (year_lo, year_hi).

    A row is copied once per distinct season pair that contains its season,
    never once per comparison.
    """
    seasons = _pairs_both(spark, data_dir).select("year_lo", "year_hi").distinct()
    by_year = seasons.select(F.col("year_lo").alias("year"), "year_lo", "year_hi").unionByName(
        seasons.where(F.col("year_lo") != F.col("year_hi")).select(F.col("year_hi").alias("year"), "year_lo", "year_hi")
    )
    return rows.join(F.broadcast(by_year), "year")  # pairs of seasons: a few hundred rows at most


def _cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stages.enriched(spark, data_dir)
    cond = F.lit(True)
    for f in similarity_features(spark, data_dir):
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def cohort_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample SD of each similarity feature over each season pair's cohort."""
    return stages.materialise(spark, data_dir, "cohort_zscore", lambda: _compute_cohort_zscore(spark, data_dir))


def _compute_cohort_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = similarity_features(spark, data_dir)
    members = _season_pair_members(spark, data_dir, _cohort_rows(spark, data_dir).select("year", *feats))
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in feats:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    stats = members.groupBy("year_lo", "year_hi").agg(*aggs)
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"m_{f}").alias("mean"),
            F.when(F.col(f"s_{f}").isNull() | (F.col(f"s_{f}") == 0), F.lit(1e-9)).otherwise(F.col(f"s_{f}")).alias("sd"),
        )
        for f in feats
    ]
    return stats.select("year_lo", "year_hi", "n", F.inline(F.array(*items))).select(
        "year_lo", "year_hi", "feature", "n", "mean", "sd"
    )


def _pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and feature: both values and years, the season pair, and the cohort stats."""
    feats = similarity_features(spark, data_dir)
    rows = stages.enriched(spark, data_dir).select("row_id", *feats)
    pairs = _pairs_both(spark, data_dir)
    va = rows.select(F.col("row_id").alias("row_a"), F.array(*feats).alias("va"))
    vb = rows.select(F.col("row_id").alias("row_b"), F.array(*feats).alias("vb"))
    joined = pairs.join(va, "row_a").join(vb, "row_b")
    items = [
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col("va")[i].alias("value_a"), F.col("vb")[i].alias("value_b"))
        for i, f in enumerate(feats)
    ]
    long = joined.select("pair_id", "year_a", "year_b", "year_lo", "year_hi", F.inline(F.array(*items)))
    stats = cohort_zscore(spark, data_dir)
    out = long.join(stats, ["year_lo", "year_hi", "feature"], "left")
    def z(v: str):
        return (F.col(v) - F.col("mean")) / F.col("sd")

    return out.withColumns({"z_a": z("value_a"), "z_b": z("value_b")})


def _importance(values: DataFrame) -> DataFrame:
    raw = F.coalesce(F.abs("z_a"), F.lit(0.0)) + F.coalesce(F.abs("z_b"), F.lit(0.0))
    raw = F.when(raw == 0, F.lit(1e-9)).otherwise(raw)
    w = Window.partitionBy("pair_id")
    return values.withColumn("_raw", raw).withColumn("importance", F.col("_raw") / F.sum("_raw").over(w)).drop("_raw")


def pair_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature weights of each comparison from both rows' absolute z-scores, summing to one."""
    return _importance(_pair_values(spark, data_dir)).select("pair_id", "feature", "importance")


def _percentiles(spark: SparkSession, data_dir: str, values: DataFrame) -> DataFrame:
    """pct_a and pct_b against each pair's two-season cohort, from per-season counts.

    Probe values join the cohort rows with weight 0, so each probe gets exact
    counts of cohort values below and equal without comparing it to every row.
    """
    feats = similarity_features(spark, data_dir)
    cohort_long = cohort.long_by(
        _cohort_rows(spark, data_dir)
        .join(values.select(F.col("year_lo").alias("year")).union(values.select(F.col("year_hi"))).distinct(), "year", "left_semi")
        .select("year", *feats),
        ["year"],
        feats,
        "feature",
        "value",
    ).withColumn("_w", F.lit(1))
    probes = []
    for slot in ("a", "b"):
        for season in ("year_lo", "year_hi"):
            probes.append(
                values.select(
                    "pair_id",
                    "feature",
                    F.lit(slot).alias("slot"),
                    F.col(season).alias("year"),
                    F.col(f"value_{slot}").alias("value"),
                    (F.col("year_lo") != F.col("year_hi")) | F.lit(season == "year_lo"),
                ).toDF("pair_id", "feature", "slot", "year", "value", "_use")
            )
    probe = probes[0]
    for p in probes[1:]:
        probe = probe.unionByName(p)
    probe = probe.where("_use").drop("_use")
    counted = value_counts(
        cohort_long.unionByName(probe.select("year", "feature", "value").withColumn("_w", F.lit(0))),
        ["year", "feature"],
        "value",
        "_w",
    )
    per_season = attach_counts(probe, counted, ["year", "feature"], "value")
    pct = per_season.groupBy("pair_id", "feature", "slot").agg(
        ((F.sum("n_below") + (F.sum("n_equal") + 1) / 2.0) / F.sum("n_group")).alias("pct")
    )
    return pct.groupBy("pair_id", "feature").pivot("slot", ["a", "b"]).agg(F.first("pct")).withColumnsRenamed(
        {"a": "pct_a", "b": "pct_b"}
    )


def pair_feature_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison and feature: values, difference, z gap, percentiles and importance."""
    return _feature_diff(spark, data_dir).drop("position")


def _feature_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.materialise(spark, data_dir, "pair_feature_diff", lambda: _compute_feature_diff(spark, data_dir))


def _compute_feature_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _importance(_pair_values(spark, data_dir))
    pct = _percentiles(spark, data_dir, values)
    out = values.join(pct, ["pair_id", "feature"], "left")
    return out.select(
        "pair_id",
        "feature",
        "value_a",
        "value_b",
        (F.col("value_a") - F.col("value_b")).alias("diff"),
        "z_a",
        "z_b",
        F.abs(F.col("z_a") - F.col("z_b")).alias("gap"),
        "pct_a",
        "pct_b",
        "importance",
        "position",
    )


def pair_drivers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top similarity and difference drivers of each comparison."""
    diff = _feature_diff(spark, data_dir)
    m = F.max("gap").over(Window.partitionBy("pair_id"))
    scored = diff.withColumn("_m", m).select(
        "pair_id",
        "feature",
        "position",
        (null_safe_clamp(F.lit(1.0) - F.col("gap") / (F.col("_m") + F.lit(1e-9)), 0.0, 1.0) * F.col("importance")).alias(
            "similarity"
        ),
        (F.col("gap") * F.col("importance")).alias("difference"),
    )
    long = scored.unpivot(["pair_id", "feature", "position"], ["similarity", "difference"], "kind", "score")
    w = Window.partitionBy("pair_id", "kind").orderBy(F.col("score").desc_nulls_last(), F.col("position"))
    return (
        long.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("pair_id", "kind", "rank", "feature", "score")
    )


def pair_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rows' contributions to the first index on the similarity features, by importance."""
    feats = similarity_features(spark, data_dir)
    phi = explain._enriched_explained(spark, data_dir).select("row_id", F.col(phi_column("swing_index")).alias("phi"))
    pos = {f: i for i, f in enumerate(spec.FEATURES)}
    pairs = _pairs_both(spark, data_dir)
    joined = pairs.join(phi.toDF("row_a", "phi_a"), "row_a", "left").join(phi.toDF("row_b", "phi_b"), "row_b", "left")
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.coalesce(F.col("phi_a")[pos[f]], F.lit(0.0)).alias("phi_a"),
            F.coalesce(F.col("phi_b")[pos[f]], F.lit(0.0)).alias("phi_b"),
        )
        for f in feats
    ]
    long = joined.select("pair_id", F.inline(F.array(*items)))
    imp = pair_importance(spark, data_dir)
    out = long.join(imp, ["pair_id", "feature"], "left")
    total = F.sum("importance").over(Window.partitionBy("pair_id"))
    return out.withColumn(
        "importance_share", F.when(total == 0, F.lit(0.0)).otherwise(F.col("importance") / total)
    )


def compare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison page, one nested row per comparison with both slots resolved."""
    cards = reports.pair_cards(spark, data_dir)
    card_struct = F.struct(*[c for c in cards.columns if c not in ("pair_id", "slot")])
    card_a = cards.where(F.col("slot") == "a").select("pair_id", card_struct.alias("card_a"))
    card_b = cards.where(F.col("slot") == "b").select("pair_id", card_struct.alias("card_b"))
    sim = pair_similarity(spark, data_dir)
    diff = _feature_diff(spark, data_dir)
    features = diff.groupBy("pair_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("position", "feature", "value_a", "value_b", "diff", "z_a", "z_b", "gap", "pct_a", "pct_b", "importance")
            )
        ).alias("features")
    )
    drivers = pair_drivers(spark, data_dir)
    drive = drivers.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "similarity", F.struct("rank", "feature", "score")))).alias(
            "similarity_drivers"
        ),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "difference", F.struct("rank", "feature", "score")))).alias(
            "difference_drivers"
        ),
    )
    attrs = pair_attributions(spark, data_dir).groupBy("pair_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(F.struct((-F.col("importance")).alias("k"), "feature", "phi_a", "phi_b", "importance", "importance_share"))
            ),
            lambda s: s.dropFields("k"),
        ).alias("attributions")
    )
    return (
        card_a.join(card_b, "pair_id")
        .join(sim, "pair_id")
        .join(features, "pair_id")
        .join(drive, "pair_id", "left")
        .join(attrs, "pair_id", "left")
    )


def player_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything on the hitter page for each card request, one nested row per request."""
    cards = reports.entity_card(spark, data_dir)
    resolved = reports.resolve_cards(spark, data_dir)
    profile = bios.flatten_latest(read_table(spark, data_dir, "player_bios"))
    bio = profile.select("id", F.struct(*[c for c in profile.columns if c != "id"]).alias("bio"))
    wide = explain._enriched_explained(spark, data_dir)
    top = attribution.top_features(
        wide.join(resolved.select("row_id").distinct(), "row_id", "left_semi"), ["row_id"], ["swing_index"], 8
    )
    top_rows = resolved.join(top, "row_id").groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature", "value", "phi"))).alias("top_contributions")
    )
    trend = explain.attribution_trend(spark, data_dir)
    trend_rows = (
        resolved.select("request_id", "id")
        .join(trend, "id")
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(F.struct("year", "feature_group", "feature", "phi"))).alias("trend"))
    )
    near = neighbors_for_cards(spark, data_dir).groupBy("request_id").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "neighbor_id", "neighbor_year", "neighbor_side", "cosine", "shown"))
        ).alias("neighbors")
    )
    card = cards.select("request_id", F.struct(*[c for c in cards.columns if c != "request_id"]).alias("card"), "id")
    return (
        card.join(bio, "id", "left")
        .join(top_rows, "request_id", "left")
        .join(trend_rows, "request_id", "left")
        .join(near, "request_id", "left")
        .drop("id")
    )
