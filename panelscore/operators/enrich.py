"""Team and age enrichment: id crosswalk, season rosters, name fallback, gap fill.

Stages, in order:

1. ``crosswalk``: attach the roster id (``fid``) of each hitter id.
2. ``roster``: batting then pitching rows of the panel's seasons, one per
   (roster id, season) with batting first; joined on (fid, year).
3. ``fallback``: a name-keyed season file fills team and age where still null.
   ``mode="expand"`` keeps one row per match, so namesakes multiply rows;
   ``mode="strict"`` fills only from an unambiguous (name, season).
4. gap fill (:mod:`.fill`), across hitters (``scope="global"``) or not.
5. drop rows with null team, age or name; team sentinels become ``TOT``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import asc_nulls_last, match_name, strip, truncated_number
from .fill import fill_gaps

ROSTER_COLUMNS = ("source", "priority", "IDfg", "Season", "Name", "Team", "Age", "PA")


def crosswalk_ids(crosswalk: DataFrame) -> DataFrame:
    """One ``(id, fid)`` per hitter id; rows equal in the hitter id are copies."""
    return crosswalk.select(F.col("key_mlbam").alias("id"), F.col("key_fangraphs").alias("fid")).dropDuplicates(
        ["id"]
    )


def period_scan(panel_years: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Batting and pitching rows whose season occurs in ``panel_years`` (column ``year``), tagged."""
    seasons = panel_years.select(F.col("year").alias("Season")).distinct()
    tagged = batting.withColumns({"source": F.lit("batting"), "priority": F.lit(1)}).unionByName(
        pitching.withColumns({"source": F.lit("pitching"), "priority": F.lit(2)}), allowMissingColumns=True
    )
    return tagged.join(F.broadcast(seasons), "Season", "left_semi").select(*ROSTER_COLUMNS)


def priority_dedup(roster: DataFrame) -> DataFrame:
    """One row per (IDfg, Season): lowest priority, then smallest Team, Age, PA, nulls last.

    An aggregate of the minimum ordering struct, so duplicates are combined
    map-side rather than sorted per key.
    """
    order = F.struct(
        F.col("priority").alias("priority"),
        *asc_nulls_last("Team", "Team"),
        *asc_nulls_last("Age", "Age"),
        *asc_nulls_last("PA", "PA"),
        F.col("source").alias("source"),
    )
    best = roster.groupBy("IDfg", "Season").agg(F.min(order).alias("_r"))
    return best.select("IDfg", "Season", *[F.col("_r").getField(c).alias(c) for c in ("source", "Team", "Age", "PA")])


def attach_roster(scored: DataFrame, crosswalk: DataFrame, roster: DataFrame) -> DataFrame:
    """Stage 1 and 2: team and age by roster id and season; misses stay null."""
    ids = crosswalk_ids(crosswalk)
    teams = priority_dedup(roster).select(
        F.col("IDfg").alias("fid"), F.col("Season").alias("year"), F.col("Team").alias("team"), F.col("Age").alias("age")
    )
    return scored.join(ids, "id", "left").join(teams, ["fid", "year"], "left").drop("fid")


def fallback_keys(fallback: DataFrame) -> DataFrame:
    """Fallback rows keyed by stripped name and truncated season; unreadable seasons drop out."""
    return fallback.select(
        strip("Name").alias("_fname"),
        truncated_number("Season", "int").alias("_fseason"),
        F.col("Team").alias("_fteam"),
        F.col("Age").alias("_fage"),
    ).where(F.col("_fname").isNotNull() & F.col("_fseason").isNotNull())


def attach_fallback(df: DataFrame, fallback: DataFrame, mode: str = "expand") -> DataFrame:
    """Stage 3: fill team and age, each where still null, from rows matching on (name, year)."""
    keys = fallback_keys(fallback)
    if mode == "strict":
        pair = F.struct(F.col("_fteam").alias("t"), F.col("_fage").alias("a"))
        agg = keys.groupBy("_fname", "_fseason").agg(F.min(pair).alias("_lo"), F.max(pair).alias("_hi"))
        same = F.col("_lo.t").eqNullSafe(F.col("_hi.t")) & F.col("_lo.a").eqNullSafe(F.col("_hi.a"))
        keys = agg.where(same).select(
            "_fname", "_fseason", F.col("_lo.t").alias("_fteam"), F.col("_lo.a").alias("_fage")
        )
    elif mode != "expand":
        raise ValueError("mode must be 'expand' or 'strict'")
    cols = df.columns
    joined = df.withColumn("_mname", match_name("name")).join(
        keys,
        (F.col("_mname") == F.col("_fname")) & (F.col("year") == F.col("_fseason")),
        "left",
    )
    return joined.withColumns(
        {"team": F.coalesce(F.col("team"), F.col("_fteam")), "age": F.coalesce(F.col("age"), F.col("_fage"))}
    ).select(*cols)


def replace_sentinels(df: DataFrame, column: str = "team") -> DataFrame:
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(*spec.TEAM_SENTINELS), F.lit(spec.MULTI_TEAM)).otherwise(c))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["team", "age", "name"])


@dataclass
class EnrichStages:
    """The enrichment plan, lazily, stage by stage."""

    id_join: DataFrame
    name_fallback: DataFrame
    gap_fill: DataFrame
    final: DataFrame


def enrich(
    scored: DataFrame,
    crosswalk: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    fallback: DataFrame,
    mode: str = "expand",
    scope: str = "global",
) -> EnrichStages:
    """Run stages 1 to 5 as one lazy plan and expose each stage's frame."""
    roster = period_scan(scored.select("year"), batting, pitching)
    id_join = attach_roster(scored, crosswalk, roster)
    named = attach_fallback(id_join, fallback, mode)
    filled = fill_gaps(named, ["team", "age"], scope=scope)
    final = replace_sentinels(drop_incomplete(filled))
    return EnrichStages(id_join, named, filled, final)


def coverage(stages: EnrichStages) -> DataFrame:
    """Rows and known team and age counts after each stage, one row per stage."""

    def counts(no: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(no).cast("int").alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("team").alias("n_team"),
            F.count("age").alias("n_age"),
        )

    parts = [
        counts(1, "id_join", stages.id_join),
        counts(2, "name_fallback", stages.name_fallback),
        counts(3, "gap_fill", stages.gap_fill),
        counts(4, "final", stages.final),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
