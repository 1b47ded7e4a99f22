"""Jobs behind the leaderboards and hitter cards: filters, ranks, percentiles, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import cohort, report
from ..operators.resolve import resolve
from ..workspace import read_table
from . import stages

LEADERBOARD_COLUMNS = (
    "row_num",
    "id",
    "year",
    "name",
    "team",
    "age",
    "swings_competitive",
    "swing_index",
    "contact_index",
    "power_index",
)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.enriched(spark, data_dir)


def canonical_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched panel with canonical column names and display-form names."""
    df = _enriched(spark, data_dir).select(*spec.ENRICHED_COLUMNS)
    return report.canonical_columns(df)


def cohort_filter(spark: SparkSession, data_dir: str, seasons=(spec.DEFAULT_SEASON,), age_range=None, swing_range=None) -> DataFrame:
    """Enriched rows of the given seasons inside inclusive age and swing ranges."""
    df = _enriched(spark, data_dir).select(*spec.ENRICHED_COLUMNS)
    return report.cohort_filter(df, list(seasons), age_range, swing_range)


def name_search(spark: SparkSession, data_dir: str, pattern: str = "") -> DataFrame:
    """Enriched rows whose display name matches a case-insensitive regular expression."""
    df = _enriched(spark, data_dir).select(*spec.ENRICHED_COLUMNS)
    return report.name_search(df, pattern)


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default leaderboard bounds: integer age and swing ranges and the default season."""
    return report.bounds(_enriched(spark, data_dir))


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons per hitter with row counts and first and last season."""
    return _enriched(spark, data_dir).groupBy("id").agg(
        F.sort_array(F.collect_set("year")).alias("seasons"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    score: str = "swing_index",
    age_range=None,
    swing_range=None,
    pattern: str = "",
) -> DataFrame:
    """A season's filtered leaderboard sorted by an index, numbered from 1."""
    df = _enriched(spark, data_dir).select(*spec.ENRICHED_COLUMNS)
    board = report.leaderboard(df, season, score, age_range, swing_range, pattern)
    return board.select(*LEADERBOARD_COLUMNS)


def sorted_page(
    spark: SparkSession,
    data_dir: str,
    sort_col: str = "swing_index",
    ascending: bool = False,
    size: int = 30,
    page: int = 1,
) -> DataFrame:
    """One page of the default leaderboard re-sorted by any of its columns, with totals."""
    board = leaderboard(spark, data_dir)
    page_rows = report.sorted_page(board, sort_col, ascending, size, page)
    return page_rows.select("position", *LEADERBOARD_COLUMNS, "total_rows", "total_pages")


def cohort_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season competition rank of every enriched row for each index, with cohort size and position."""
    return cohort.index_ranks(_enriched(spark, data_dir), spec.ROW_KEY)


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank percentile of each similarity feature within the row's season."""
    return cohort.feature_percentiles(_complete_similarity(spark, data_dir), spec.ROW_KEY)


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-season feature percentiles to 0.01, without shuffling the rows."""
    return cohort.approx_feature_percentiles(_complete_similarity(spark, data_dir), spec.ROW_KEY)


def _complete_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _enriched(spark, data_dir)
    cond = F.col("name").isNotNull()
    for f in spec.SIMILARITY_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def _card_rows(panel: DataFrame, resolved: DataFrame, keys: list[str]) -> DataFrame:
    """Resolved rows with age, team, indices and their season ranks, wide."""
    ranks = cohort.index_ranks(panel, ["row_id", "year"])
    wanted = ranks.join(resolved.select("row_id").distinct(), "row_id", "left_semi")
    wide = wanted.groupBy("row_id").pivot("score", list(spec.INDEX_COLUMNS)).agg(
        F.first("rank").alias("rank"), F.first("cohort_size").alias("cohort_size")
    )
    rank_cols = {
        "swing_rank": "swing_index_rank",
        "contact_rank": "contact_index_rank",
        "power_rank": "power_index_rank",
    }
    wide = wide.select(
        "row_id",
        *[F.col(src).alias(dst) for dst, src in rank_cols.items()],
        F.col("swing_index_cohort_size").alias("cohort_size"),
    )
    attrs = panel.select("row_id", "age", "team", *spec.INDEX_COLUMNS)
    return (
        resolved.join(attrs, "row_id", "inner")
        .join(wide, "row_id", "inner")
        .select(*keys, "id", "year", "age", "team", *spec.INDEX_COLUMNS, *rank_cols, "cohort_size")
    )


def resolve_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card requests resolved to one enriched row each: ``request_id, id, year, row_id``."""
    def build():
        requests = read_table(spark, data_dir, "card_requests")
        return resolve(_enriched(spark, data_dir), requests, "id", "season", ["request_id"])

    return stages.materialise(spark, data_dir, "cards_resolved", build)


def resolve_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both slots of every comparison request resolved: ``pair_id, slot, id, year, row_id``."""
    def build():
        pairs = read_table(spark, data_dir, "pair_requests")
        slots = pairs.select(
            "pair_id", F.lit("a").alias("slot"), F.col("id_a").alias("rid"), F.col("season_a").alias("rs")
        ).unionByName(
            pairs.select("pair_id", F.lit("b").alias("slot"), F.col("id_b").alias("rid"), F.col("season_b").alias("rs"))
        )
        return resolve(_enriched(spark, data_dir), slots, "rid", "rs", ["pair_id", "slot"])

    return stages.materialise(spark, data_dir, "pairs_resolved", build)


def entity_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, team, indices, season ranks and cohort size of each card request's row."""
    return _card_rows(_enriched(spark, data_dir), resolve_cards(spark, data_dir), ["request_id"])


def resolve_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched row each comparison slot resolves to."""
    resolved = resolve_pairs(spark, data_dir)
    rows = _enriched(spark, data_dir).select("row_id", "side", "loaded_at")
    return resolved.join(rows, "row_id").select("pair_id", "slot", "id", "year", "side", "loaded_at")


def pair_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side cards of both resolved rows of each comparison."""
    return _card_rows(_enriched(spark, data_dir), resolve_pairs(spark, data_dir), ["pair_id", "slot"])
