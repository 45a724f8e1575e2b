"""Report queries behind the dashboard: rankings, lists, headline totals and filters.

Rankings number their rows with `with_position`, which sorts with a range
partitioning and never pulls all rows into one task; top-k lists use a limit,
so only k rows meet at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ordering import top_k, with_position
from touchline.plans.gold import (
    GOLD_MATCH_SUMMARY_SQL,
    GOLD_PLAYER_SUMMARY_SQL,
    GOLD_TEAM_SUMMARY_SQL,
    gold_match_summary,
    gold_player_summary,
    gold_team_summary,
)
from touchline.plans.silver import (
    SILVER_EVENTS_SQL,
    SILVER_LINEUPS_SQL,
    SILVER_MATCHES_SQL,
    SILVER_TEAMS_SQL,
    silver_events,
    silver_lineups,
    silver_matches,
    silver_teams,
)
from touchline.sources.feeds import Feeds

KNOCKOUT_STAGES = ("Round of 16", "Quarter-finals", "Semi-finals", "3rd Place Final", "Final")


def _desc(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def standings_order() -> list[Column]:
    return _desc("points", "goal_difference", "goals_for") + _asc("team_id", "team_name")


def scorer_order() -> list[Column]:
    return _desc("goals", "total_xg", "shots") + _asc("player_id", "player_name", "team_id", "team_name")


def standings(team_summary: DataFrame) -> DataFrame:
    """Teams by points, goal difference and goals scored, numbered from 1."""
    cols = ["team_id", "team_name", "matches_played", "points", "goal_difference", "goals_for"]
    return with_position(team_summary.select(*cols), standings_order()).select("position", *cols)


def scorer_ranking(player_summary: DataFrame) -> DataFrame:
    """Players by goals, xG and shots, numbered from 1."""
    cols = ["player_id", "player_name", "team_id", "team_name", "goals", "total_xg", "shots"]
    return with_position(player_summary.select(*cols), scorer_order()).select("position", *cols)


def top_scorers(player_summary: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the scorer ranking."""
    cols = ["player_id", "player_name", "team_id", "team_name", "goals", "total_xg", "shots"]
    out = top_k(player_summary.select(*cols), scorer_order(), k)
    return out.select("position", "player_id", "player_name", "team_name", "goals", "total_xg", "shots")


def match_schedule(match_summary: DataFrame) -> DataFrame:
    """Match summaries by date, then kick-off text, numbered from 1."""
    cols = ["match_id", "match_date", "kick_off", "home_team_name", "away_team_name",
            "home_score", "away_score", "home_xg", "away_xg"]
    order = _asc("match_date", "kick_off", "match_id")
    return with_position(match_summary.select(*cols), order).select("position", *cols)


def results_list(matches: DataFrame) -> DataFrame:
    """Date, teams, scores, winner and stage of each cleaned match, by date."""
    cols = ["match_id", "match_date", "home_team_name", "away_team_name", "home_score",
            "away_score", "winner", "stage_name"]
    return with_position(matches.select(*cols), _asc("match_date", "match_id")).select("position", *cols)


def team_sheets(lineups: DataFrame) -> DataFrame:
    """Listed players by match, team name and jersey, numbered from 1."""
    cols = ["match_id", "team_id", "team_name", "player_id", "player_name", "jersey_number", "country_name"]
    order = _asc("match_id", "team_name", "jersey_number", "team_id", "player_id")
    return with_position(lineups.select(*cols), order).select("position", *cols)


def team_list(teams: DataFrame) -> DataFrame:
    """The team dimension by name (code point order), then id."""
    cols = ["team_id", "team_name"]
    return with_position(teams.select(*cols), _asc("team_name", "team_id")).select("position", *cols)


def event_type_ranking(events: DataFrame) -> DataFrame:
    """Cleaned events per type, most frequent first."""
    counts = events.groupBy("event_type_name").agg(F.count(F.lit(1)).alias("event_count"))
    order = _desc("event_count") + _asc("event_type_name")
    return with_position(counts, order).select("position", "event_type_name", "event_count")


def goals_by_team(team_summary: DataFrame) -> DataFrame:
    """Teams by goals scored, for the goals-per-team chart."""
    cols = ["team_id", "team_name", "goals_for"]
    order = _desc("goals_for") + _asc("team_id", "team_name")
    return with_position(team_summary.select(*cols), order).select("position", *cols)


def _goals(home: str = "home_score", away: str = "away_score") -> Column:
    return F.coalesce(F.sum(home), F.lit(0)) + F.coalesce(F.sum(away), F.lit(0))


def report_totals(match_summary: DataFrame, team_summary: DataFrame, player_summary: DataFrame) -> DataFrame:
    """Headline figures: matches, goals from scores, team rows and player rows.

    Each table contributes one partial row to a union that a final aggregate
    folds into a single row.
    """
    zero = F.lit(0).cast("bigint")
    m = match_summary.agg(
        F.count(F.lit(1)).alias("total_matches"), _goals().cast("bigint").alias("total_goals"),
        zero.alias("total_teams"), zero.alias("total_players"),
    )
    t = team_summary.agg(
        zero.alias("total_matches"), zero.alias("total_goals"),
        F.count(F.lit(1)).alias("total_teams"), zero.alias("total_players"),
    )
    p = player_summary.agg(
        zero.alias("total_matches"), zero.alias("total_goals"),
        zero.alias("total_teams"), F.count(F.lit(1)).alias("total_players"),
    )
    parts = m.unionByName(t).unionByName(p)
    return parts.agg(*[F.sum(c).cast("bigint").alias(c) for c in
                       ("total_matches", "total_goals", "total_teams", "total_players")])


def match_timeline(match_summary: DataFrame) -> DataFrame:
    """Matches, goals and xG per match date; null dates form one row."""
    return match_summary.groupBy("match_date").agg(
        F.count(F.lit(1)).alias("matches"),
        _goals().cast("bigint").alias("goals"),
        F.sum(F.col("home_xg") + F.col("away_xg")).alias("xg"),
    )


def stage_report(match_summary: DataFrame, stages: Iterable[str] = KNOCKOUT_STAGES) -> DataFrame:
    """Match figures of the chosen stages (exact names), one row per stage with matches."""
    chosen = match_summary.where(F.col("stage_name").isin(list(stages)))
    return chosen.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("matches"),
        _goals().cast("bigint").alias("goals"),
        F.sum(F.col("home_shots") + F.col("away_shots")).alias("shots"),
        F.sum(F.col("home_xg") + F.col("away_xg")).alias("xg"),
    )


def match_detail(match_summary: DataFrame) -> DataFrame:
    """Score, stage, winner and xG of each match, for the detail page."""
    return match_summary.select(
        "match_id", "match_date", "kick_off", "stage_name", "home_team_name", "away_team_name",
        "home_score", "away_score", "winner", "total_goals", "home_xg", "away_xg",
    )


def team_players(player_summary: DataFrame, teams: DataFrame | Iterable[int]) -> DataFrame:
    """Player summary rows of the chosen teams; a null team never matches.

    `teams` is a list of ids or a DataFrame with a `team_id` column; either way
    it filters with a semi join, so player rows are never duplicated.
    """
    cols = ["team_id", "team_name", "player_id", "player_name", "matches_played", "goals", "total_xg"]
    if not isinstance(teams, DataFrame):
        return player_summary.where(F.col("team_id").isin(list(teams))).select(*cols)
    chosen = teams.select("team_id").where(F.col("team_id").isNotNull())
    return player_summary.join(chosen, "team_id", "left_semi").select(*cols)


# Jobs over a feeds root: (spark, root) -> DataFrame.


def standings_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """League table over all cleaned matches."""
    return standings(gold_team_summary(silver_matches(Feeds(spark, root).matches)))


def scorer_ranking_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All players by goals, xG and shots."""
    return scorer_ranking(gold_player_summary(silver_events(Feeds(spark, root).events)))


def top_scorers_from_feeds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten leading scorers."""
    return top_scorers(gold_player_summary(silver_events(Feeds(spark, root).events)), k)


def _match_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return gold_match_summary(silver_matches(feeds.matches), silver_events(feeds.events))


def match_schedule_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every match summary in calendar order."""
    return match_schedule(_match_summary(spark, root))


def results_list_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Results of every cleaned match by date."""
    return results_list(silver_matches(Feeds(spark, root).matches))


def team_sheets_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Team sheets of every match."""
    return team_sheets(silver_lineups(Feeds(spark, root).lineups))


def team_list_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension by name."""
    return team_list(silver_teams(Feeds(spark, root).matches))


def event_type_ranking_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Event types by frequency."""
    return event_type_ranking(silver_events(Feeds(spark, root).events))


def goals_by_team_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Teams by goals scored."""
    return goals_by_team(gold_team_summary(silver_matches(Feeds(spark, root).matches)))


def report_totals_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline figures."""
    feeds = Feeds(spark, root)
    matches = silver_matches(feeds.matches)
    events = silver_events(feeds.events)
    return report_totals(
        gold_match_summary(matches, events), gold_team_summary(matches), gold_player_summary(events)
    )


def match_timeline_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-date matches, goals and xG."""
    return match_timeline(_match_summary(spark, root))


def stage_report_from_feeds(spark: SparkSession, root: str, stages: Iterable[str] = KNOCKOUT_STAGES) -> DataFrame:
    """Match figures of the knockout stages."""
    return stage_report(_match_summary(spark, root), stages)


def match_detail_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of every match."""
    return match_detail(_match_summary(spark, root))


def team_players_from_feeds(spark: SparkSession, root: str, top_teams: int = 3) -> DataFrame:
    """Players of the teams at the top of the standings (the first `top_teams` positions)."""
    feeds = Feeds(spark, root)
    leaders = top_k(gold_team_summary(silver_matches(feeds.matches)), standings_order(), top_teams)
    return team_players(gold_player_summary(silver_events(feeds.events)), leaders)


# SQL of the expected result (DuckDB dialect) over the feed tables.

STANDINGS_SQL = f"""
WITH t AS ({GOLD_TEAM_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY points DESC NULLS LAST, goal_difference DESC NULLS LAST,
              goals_for DESC NULLS LAST, team_id ASC NULLS LAST, team_name ASC NULLS LAST) AS INTEGER) AS position,
       team_id, team_name, matches_played, points, goal_difference, goals_for
FROM t
"""

_SCORER_WINDOW = ("ORDER BY goals DESC NULLS LAST, total_xg DESC NULLS LAST, shots DESC NULLS LAST, "
                  "player_id ASC NULLS LAST, player_name ASC NULLS LAST, team_id ASC NULLS LAST, "
                  "team_name ASC NULLS LAST")

SCORER_RANKING_SQL = f"""
WITH p AS ({GOLD_PLAYER_SUMMARY_SQL})
SELECT CAST(row_number() OVER ({_SCORER_WINDOW}) AS INTEGER) AS position,
       player_id, player_name, team_id, team_name, goals, total_xg, shots
FROM p
"""

TOP_SCORERS_SQL = f"""
SELECT position, player_id, player_name, team_name, goals, total_xg, shots
FROM ({SCORER_RANKING_SQL}) WHERE position <= 10
"""

MATCH_SCHEDULE_SQL = f"""
WITH g AS ({GOLD_MATCH_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY match_date ASC NULLS LAST, kick_off ASC NULLS LAST, match_id) AS INTEGER) AS position,
       match_id, match_date, kick_off, home_team_name, away_team_name, home_score, away_score, home_xg, away_xg
FROM g
"""

RESULTS_LIST_SQL = f"""
WITH m AS ({SILVER_MATCHES_SQL})
SELECT CAST(row_number() OVER (ORDER BY match_date ASC NULLS LAST, match_id) AS INTEGER) AS position,
       match_id, match_date, home_team_name, away_team_name, home_score, away_score, winner, stage_name
FROM m
"""

TEAM_SHEETS_SQL = f"""
WITH l AS ({SILVER_LINEUPS_SQL})
SELECT CAST(row_number() OVER (ORDER BY match_id ASC NULLS LAST, team_name ASC NULLS LAST,
              jersey_number ASC NULLS LAST, team_id ASC NULLS LAST, player_id ASC NULLS LAST) AS INTEGER) AS position,
       match_id, team_id, team_name, player_id, player_name, jersey_number, country_name
FROM l
"""

TEAM_LIST_SQL = f"""
WITH t AS ({SILVER_TEAMS_SQL})
SELECT CAST(row_number() OVER (ORDER BY team_name ASC NULLS LAST, team_id) AS INTEGER) AS position,
       team_id, team_name
FROM t
"""

EVENT_TYPE_RANKING_SQL = f"""
WITH e AS ({SILVER_EVENTS_SQL}),
c AS (SELECT event_type_name, count(*) AS event_count FROM e GROUP BY event_type_name)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type_name ASC NULLS LAST) AS INTEGER) AS position,
       event_type_name, event_count
FROM c
"""

GOALS_BY_TEAM_SQL = f"""
WITH t AS ({GOLD_TEAM_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY goals_for DESC NULLS LAST, team_id ASC NULLS LAST,
              team_name ASC NULLS LAST) AS INTEGER) AS position,
       team_id, team_name, goals_for
FROM t
"""

REPORT_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({GOLD_MATCH_SUMMARY_SQL})) AS total_matches,
       (SELECT CAST(coalesce(sum(home_score), 0) + coalesce(sum(away_score), 0) AS BIGINT)
          FROM ({GOLD_MATCH_SUMMARY_SQL})) AS total_goals,
       (SELECT count(*) FROM ({GOLD_TEAM_SUMMARY_SQL})) AS total_teams,
       (SELECT count(*) FROM ({GOLD_PLAYER_SUMMARY_SQL})) AS total_players
"""

MATCH_TIMELINE_SQL = f"""
WITH g AS ({GOLD_MATCH_SUMMARY_SQL})
SELECT match_date, count(*) AS matches,
       CAST(coalesce(sum(home_score), 0) + coalesce(sum(away_score), 0) AS BIGINT) AS goals,
       sum(home_xg + away_xg) AS xg
FROM g GROUP BY match_date
"""

STAGE_REPORT_SQL = f"""
WITH g AS ({GOLD_MATCH_SUMMARY_SQL})
SELECT stage_name, count(*) AS matches,
       CAST(coalesce(sum(home_score), 0) + coalesce(sum(away_score), 0) AS BIGINT) AS goals,
       CAST(sum(home_shots + away_shots) AS BIGINT) AS shots, sum(home_xg + away_xg) AS xg
FROM g WHERE stage_name IN ({", ".join("'" + s + "'" for s in KNOCKOUT_STAGES)})
GROUP BY stage_name
"""

MATCH_DETAIL_SQL = f"""
SELECT match_id, match_date, kick_off, stage_name, home_team_name, away_team_name,
       home_score, away_score, winner, total_goals, home_xg, away_xg
FROM ({GOLD_MATCH_SUMMARY_SQL})
"""

TEAM_PLAYERS_SQL = f"""
WITH leaders AS (SELECT team_id FROM ({STANDINGS_SQL}) WHERE position <= 3),
p AS ({GOLD_PLAYER_SUMMARY_SQL})
SELECT team_id, team_name, player_id, player_name, matches_played, goals, total_xg
FROM p WHERE team_id IN (SELECT team_id FROM leaders WHERE team_id IS NOT NULL)
"""
