"""Summary (gold) tables: teams, players and matches.

Every aggregate is a single `groupBy().agg()` of built-in expressions, so
Spark combines map-side before the shuffle; a hot team or player costs one
partial row per input split, not a skewed partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.checks import published
from touchline.plans.silver import SILVER_EVENTS_SQL, SILVER_MATCHES_SQL, silver_events, silver_matches
from touchline.sources.feeds import Feeds, run_time

PLAYER_KEYS = ["player_id", "player_name", "team_id", "team_name"]


def in_play(period: Column | str = "period") -> Column:
    """Periods 1-4 (regular and extra time); a shoot-out (5) or null period fails."""
    p = F.col(period) if isinstance(period, str) else period
    return F.coalesce(p <= 4, F.lit(False))


def is_type(label: str) -> Column:
    return F.coalesce(F.col("event_type_name") == label, F.lit(False))


def is_goal() -> Column:
    return is_type("Shot") & F.coalesce(F.col("shot_outcome") == "Goal", F.lit(False))


def xg_sum(gate: Column | None = None) -> Column:
    """Sum of `shot_xg` with null as 0, over rows passing `gate`."""
    xg = F.coalesce(F.col("shot_xg"), F.lit(0.0))
    return F.sum(xg if gate is None else F.when(gate, xg).otherwise(F.lit(0.0)))


def team_results(matches: DataFrame) -> DataFrame:
    """Two rows per cleaned match, home side then away, with 0/1 result flags.

    One scan: both sides come from one `inline` of a two-element array. With a
    null score, the goals are null and all three flags 0.
    """
    sides = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"),
            F.col("home_team_name").alias("team_name"),
            F.col("home_score").alias("goals_for"),
            F.col("away_score").alias("goals_against"),
        ),
        F.struct(
            F.col("away_team_id").alias("team_id"),
            F.col("away_team_name").alias("team_name"),
            F.col("away_score").alias("goals_for"),
            F.col("home_score").alias("goals_against"),
        ),
    )
    rows = matches.select("match_id", F.inline(sides))
    gf, ga = F.col("goals_for"), F.col("goals_against")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("int")

    return rows.select(
        "match_id", "team_id", "team_name", "goals_for", "goals_against",
        flag(gf > ga).alias("win"), flag(gf == ga).alias("draw"), flag(gf < ga).alias("loss"),
    )


def gold_team_summary(matches: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Per (team_id, team_name): played, results, goals and points (3 per win, 1 per draw)."""
    agg = team_results(matches).groupBy("team_id", "team_name").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("draw").cast("bigint").alias("draws"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
    return agg.withColumns(
        {
            "goal_difference": F.col("goals_for") - F.col("goals_against"),
            "points": 3 * F.col("wins") + F.col("draws"),
            "_created_at": run_time(created_at),
        }
    )


def _player_aggregates(events: DataFrame, keys: list[str], shootouts: bool) -> DataFrame:
    gate = F.lit(True) if shootouts else in_play()
    return (
        events.where(F.col("player_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("match_id").alias("matches_played"),
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(is_type("Pass")).alias("passes"),
            F.count_if(is_type("Shot") & gate).alias("shots"),
            F.count_if(is_goal() & gate).alias("goals"),
            F.round(xg_sum(gate), 3).alias("total_xg"),
            F.count_if(F.coalesce(F.col("under_pressure"), F.lit(False))).alias("events_under_pressure"),
        )
    )


def gold_player_summary(
    events: DataFrame, created_at: dt.datetime | None = None, include_shootouts: bool = False
) -> DataFrame:
    """Per (player_id, player_name, team_id, team_name) over cleaned events with a player.

    Matches, events, passes and pressured events count every period; shots,
    goals and xG only periods 1-4 unless `include_shootouts`. A player under two
    spellings, or for two teams, gives two rows.
    """
    agg = _player_aggregates(events, PLAYER_KEYS, include_shootouts)
    return agg.select(
        *PLAYER_KEYS, "matches_played", "total_events", "passes", "shots", "goals", "total_xg",
        "events_under_pressure",
        F.round(F.col("goals") - F.col("total_xg"), 3).alias("xg_difference"),
        run_time(created_at).alias("_created_at"),
    )


def team_match_stats(events: DataFrame) -> DataFrame:
    """Passes, shots and rounded xG per (match_id, team_id), periods 1-4 only."""
    return (
        events.where(F.col("team_id").isNotNull() & in_play())
        .groupBy("match_id", "team_id")
        .agg(
            F.count_if(is_type("Pass")).alias("passes"),
            F.count_if(is_type("Shot")).alias("shots"),
            F.round(xg_sum(), 3).alias("xg"),
        )
    )


def gold_match_summary(
    matches: DataFrame, events: DataFrame, created_at: dt.datetime | None = None
) -> DataFrame:
    """Every cleaned match, its columns unchanged, plus home and away passes, shots and xG.

    Stats are joined on `match_id` alone and split into home and away by team,
    so both sides and the final join share one partitioning by match. A side
    without events gets zeros; events of unknown matches or third teams drop out.
    """
    stats = team_match_stats(events)
    sides = matches.select("match_id", "home_team_id", "away_team_id")
    per_match = (
        stats.join(sides, "match_id")
        .groupBy("match_id")
        .agg(
            *[
                F.sum(F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col(m))).alias(f"{side}_{m}")
                for side in ("home", "away")
                for m in ("passes", "shots", "xg")
            ]
        )
    )
    out = matches.join(per_match, "match_id", "left")
    fill = {
        f"{side}_{m}": F.coalesce(F.col(f"{side}_{m}"), F.lit(0.0 if m == "xg" else 0).cast(t))
        for side in ("home", "away")
        for m, t in (("passes", "bigint"), ("shots", "bigint"), ("xg", "double"))
    }
    return out.withColumns(fill).select(
        *matches.columns,
        *fill.keys(),
        run_time(created_at).alias("_gold_created_at"),
    )


# Jobs over a feeds root: (spark, root) -> DataFrame.


def team_results_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-side result rows of every cleaned match."""
    return team_results(silver_matches(Feeds(spark, root).matches))


def gold_team_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the team summary over all cleaned matches."""
    return published(gold_team_summary(silver_matches(Feeds(spark, root).matches)), "gold_team_summary")


def gold_player_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write, check and return the player summary, shoot-out kicks excluded from shooting figures."""
    return published(gold_player_summary(silver_events(Feeds(spark, root).events)), "gold_player_summary")


def player_summary_with_shootouts_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Player summary counting shoot-out kicks as shots, goals and xG."""
    return gold_player_summary(silver_events(Feeds(spark, root).events), include_shootouts=True)


def team_match_stats_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-match team passes, shots and xG, shoot-outs excluded."""
    return team_match_stats(silver_events(Feeds(spark, root).events))


def gold_match_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the match summary: cleaned matches with home and away event figures."""
    feeds = Feeds(spark, root)
    return published(gold_match_summary(silver_matches(feeds.matches), silver_events(feeds.events)), "gold_match_summary")


# SQL of the expected result (DuckDB dialect) over the feed tables, audit columns left out.

TEAM_RESULTS_SQL = f"""
WITH m AS ({SILVER_MATCHES_SQL}),
sides AS (
  SELECT match_id, home_team_id AS team_id, home_team_name AS team_name,
         home_score AS goals_for, away_score AS goals_against FROM m
  UNION ALL
  SELECT match_id, away_team_id, away_team_name, away_score, home_score FROM m)
SELECT match_id, team_id, team_name, goals_for, goals_against,
       CAST(coalesce(goals_for > goals_against, false) AS INTEGER) AS win,
       CAST(coalesce(goals_for = goals_against, false) AS INTEGER) AS draw,
       CAST(coalesce(goals_for < goals_against, false) AS INTEGER) AS loss
FROM sides
"""

GOLD_TEAM_SUMMARY_SQL = f"""
WITH r AS ({TEAM_RESULTS_SQL})
SELECT team_id, team_name, count(DISTINCT match_id) AS matches_played,
       CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws,
       CAST(sum(loss) AS BIGINT) AS losses,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
       CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_difference,
       CAST(3 * sum(win) + sum(draw) AS BIGINT) AS points
FROM r GROUP BY team_id, team_name
"""


def _player_summary_sql(shootouts: bool) -> str:
    gate = "true" if shootouts else "coalesce(period <= 4, false)"
    return f"""
WITH e AS ({SILVER_EVENTS_SQL})
SELECT player_id, player_name, team_id, team_name,
       count(DISTINCT match_id) AS matches_played, count(*) AS total_events,
       count(*) FILTER (WHERE event_type_name = 'Pass') AS passes,
       count(*) FILTER (WHERE event_type_name = 'Shot' AND {gate}) AS shots,
       count(*) FILTER (WHERE event_type_name = 'Shot' AND shot_outcome = 'Goal' AND {gate}) AS goals,
       round(sum(CASE WHEN {gate} THEN coalesce(shot_xg, 0) ELSE 0 END), 3) AS total_xg,
       count(*) FILTER (WHERE under_pressure) AS events_under_pressure,
       round(count(*) FILTER (WHERE event_type_name = 'Shot' AND shot_outcome = 'Goal' AND {gate})
             - round(sum(CASE WHEN {gate} THEN coalesce(shot_xg, 0) ELSE 0 END), 3), 3) AS xg_difference
FROM e WHERE player_id IS NOT NULL
GROUP BY player_id, player_name, team_id, team_name
"""


GOLD_PLAYER_SUMMARY_SQL = _player_summary_sql(False)
PLAYER_SUMMARY_WITH_SHOOTOUTS_SQL = _player_summary_sql(True)

TEAM_MATCH_STATS_SQL = f"""
WITH e AS ({SILVER_EVENTS_SQL})
SELECT match_id, team_id,
       count(*) FILTER (WHERE event_type_name = 'Pass') AS passes,
       count(*) FILTER (WHERE event_type_name = 'Shot') AS shots,
       round(sum(coalesce(shot_xg, 0)), 3) AS xg
FROM e WHERE team_id IS NOT NULL AND coalesce(period <= 4, false)
GROUP BY match_id, team_id
"""

GOLD_MATCH_SUMMARY_SQL = f"""
WITH m AS ({SILVER_MATCHES_SQL}), s AS ({TEAM_MATCH_STATS_SQL})
SELECT m.*,
       coalesce(h.passes, 0) AS home_passes, coalesce(h.shots, 0) AS home_shots, coalesce(h.xg, 0.0) AS home_xg,
       coalesce(a.passes, 0) AS away_passes, coalesce(a.shots, 0) AS away_shots, coalesce(a.xg, 0.0) AS away_xg
FROM m
LEFT JOIN s h ON h.match_id = m.match_id AND h.team_id = m.home_team_id
LEFT JOIN s a ON a.match_id = m.match_id AND a.team_id = m.away_team_id
"""
