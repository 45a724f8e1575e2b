"""Cleaned (silver) tables: typed, flattened, one row per key.

Each builder takes the raw records of a feed, with `source_path`, and is lazy.
Reads of nested fields are plain column paths, so Parquet scans read only the
leaves a downstream query uses. When records of one key differ, the copy from
the greatest `source_path` (the latest landing batch) is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, element, file_match_id, iso_date, name_of
from touchline.operators.dedup import keep_latest_source
from touchline.plans.checks import published
from touchline.sources.feeds import Feeds, run_time


def match_outcome(df: DataFrame) -> DataFrame:
    """Add `winner` (a team name or `Draw`) and `total_goals` from the scores alone.

    A null score, or a level knockout decided on penalties, gives `Draw`;
    `total_goals` is null when either score is.
    """
    home, away = F.col("home_score"), F.col("away_score")
    winner = (
        F.when(home > away, F.col("home_team_name"))
        .when(home < away, F.col("away_team_name"))
        .otherwise(F.lit("Draw"))
    )
    return df.withColumns({"winner": winner, "total_goals": home + away})


def flatten_matches(match_records: DataFrame) -> DataFrame:
    """Typed, flattened match records with a `match_id`, before deduplication.

    Keeps `source_path` and `_last_updated` for the choice between records.
    """
    return match_records.where(F.col("match_id").isNotNull()).select(
        "match_id",
        iso_date("match_date").alias("match_date"),
        "kick_off",
        F.col("match_week").cast("int").alias("match_week"),
        F.col("competition.competition_id").alias("competition_id"),
        F.col("competition.competition_name").alias("competition_name"),
        F.col("season.season_id").alias("season_id"),
        F.col("season.season_name").alias("season_name"),
        F.col("home_team.home_team_id").alias("home_team_id"),
        F.col("home_team.home_team_name").alias("home_team_name"),
        F.col("away_team.away_team_id").alias("away_team_id"),
        F.col("away_team.away_team_name").alias("away_team_name"),
        F.col("home_score").cast("int").alias("home_score"),
        F.col("away_score").cast("int").alias("away_score"),
        F.col("competition_stage.id").alias("stage_id"),
        F.col("competition_stage.name").alias("stage_name"),
        F.col("stadium.id").alias("stadium_id"),
        F.col("stadium.name").alias("stadium_name"),
        F.col("referee.id").alias("referee_id"),
        F.col("referee.name").alias("referee_name"),
        base_name("source_path").alias("_source_file"),
        "source_path",
        F.col("last_updated").alias("_last_updated"),
    )


def latest_matches(flat: DataFrame) -> DataFrame:
    """One of the flattened records of each match: that of the latest landing batch."""
    return keep_latest_source(flat, ["match_id"], tiebreak=["_last_updated", "home_score", "away_score"])


def silver_matches(match_records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One typed, flattened row per non-null `match_id` with winner and total goals."""
    one = latest_matches(flatten_matches(match_records)).withColumn("_processed_at", run_time(processed_at))
    return match_outcome(one).select(*SILVER_MATCH_COLUMNS)


SILVER_MATCH_COLUMNS = [
    "match_id", "match_date", "kick_off", "match_week", "competition_id", "competition_name",
    "season_id", "season_name", "home_team_id", "home_team_name", "away_team_id",
    "away_team_name", "home_score", "away_score", "stage_id", "stage_name", "stadium_id",
    "stadium_name", "referee_id", "referee_name", "_source_file", "_processed_at", "winner",
    "total_goals",
]


def _ref(path: str, prefix: str) -> list:
    return [F.col(f"{path}.id").alias(f"{prefix}_id"), F.col(f"{path}.name").alias(f"{prefix}_name")]


def flatten_events(event_records: DataFrame) -> DataFrame:
    """Typed, flattened events (42 columns but `_processed_at`), before deduplication.

    Keeps `source_path` for the choice between copies.
    """
    return event_records.select(
        file_match_id("source_path").alias("match_id"),
        F.col("id").alias("event_id"),
        F.col("index").cast("int").alias("event_index"),
        F.col("period").cast("int").alias("period"),
        "timestamp",
        F.col("minute").cast("int").alias("minute"),
        F.col("second").cast("int").alias("second"),
        *_ref("type", "event_type"),
        *_ref("team", "team"),
        *_ref("player", "player"),
        *_ref("position", "position"),
        F.col("possession").cast("int").alias("possession"),
        *_ref("possession_team", "possession_team"),
        *_ref("play_pattern", "play_pattern"),
        element("location", 0).alias("location_x"),
        element("location", 1).alias("location_y"),
        "duration",
        F.coalesce(F.col("under_pressure"), F.lit(False)).alias("under_pressure"),
        F.coalesce(F.col("counterpress"), F.lit(False)).alias("counterpress"),
        *_ref("pass.recipient", "pass_recipient"),
        F.col("pass.length").alias("pass_length"),
        F.col("pass.angle").alias("pass_angle"),
        name_of("pass.height").alias("pass_height"),
        name_of("pass.outcome").alias("pass_outcome"),
        element("pass.end_location", 0).alias("pass_end_x"),
        element("pass.end_location", 1).alias("pass_end_y"),
        F.col("shot.statsbomb_xg").alias("shot_xg"),
        name_of("shot.outcome").alias("shot_outcome"),
        name_of("shot.type").alias("shot_type"),
        name_of("shot.body_part").alias("shot_body_part"),
        name_of("shot.technique").alias("shot_technique"),
        element("shot.end_location", 0).alias("shot_end_x"),
        element("shot.end_location", 1).alias("shot_end_y"),
        base_name("source_path").alias("_source_file"),
        "source_path",
    )


SILVER_EVENT_COLUMNS = [
    "match_id", "event_id", "event_index", "period", "timestamp", "minute", "second",
    "event_type_id", "event_type_name", "team_id", "team_name", "player_id", "player_name",
    "position_id", "position_name", "possession", "possession_team_id", "possession_team_name",
    "play_pattern_id", "play_pattern_name", "location_x", "location_y", "duration",
    "under_pressure", "counterpress", "pass_recipient_id", "pass_recipient_name", "pass_length",
    "pass_angle", "pass_height", "pass_outcome", "pass_end_x", "pass_end_y", "shot_xg",
    "shot_outcome", "shot_type", "shot_body_part", "shot_technique", "shot_end_x", "shot_end_y",
    "_source_file", "_processed_at",
]


def latest_events(flat: DataFrame) -> DataFrame:
    """One of the flattened rows of each event id: that of the latest landing batch."""
    known = flat.where(F.col("event_id").isNotNull() & F.col("match_id").isNotNull())
    return keep_latest_source(known, ["event_id"], tiebreak=["event_index", "shot_xg"])


def silver_events(event_records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One typed row per event id (across matches), events of unnamed files dropped.

    Rows need an `id` and a match id from the file name. Copies keep the one from
    the greatest `source_path`; the event index and xG break remaining ties so
    reruns agree.
    """
    one = latest_events(flatten_events(event_records))
    return one.drop("source_path").withColumn("_processed_at", run_time(processed_at)).select(
        *SILVER_EVENT_COLUMNS
    )


SILVER_LINEUP_COLUMNS = [
    "match_id", "team_id", "team_name", "player_id", "player_name", "player_nickname",
    "jersey_number", "country_id", "country_name", "cards", "positions", "_source_file",
    "_processed_at",
]


def silver_lineups(lineup_records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One row per listed player per match and team; cards and positions stay nested.

    A null or empty lineup list gives no rows. A null `team_id` is kept and
    counts as one value of the key.
    """
    players = lineup_records.select(
        file_match_id("source_path").alias("match_id"),
        "team_id",
        "team_name",
        "source_path",
        F.explode("lineup").alias("p"),
    )
    flat = players.select(
        "match_id",
        "team_id",
        "team_name",
        F.col("p.player_id").alias("player_id"),
        F.col("p.player_name").alias("player_name"),
        F.col("p.player_nickname").alias("player_nickname"),
        F.col("p.jersey_number").cast("int").alias("jersey_number"),
        F.col("p.country.id").alias("country_id"),
        F.col("p.country.name").alias("country_name"),
        F.col("p.cards").alias("cards"),
        F.col("p.positions").alias("positions"),
        base_name("source_path").alias("_source_file"),
        "source_path",
    ).where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
    one = keep_latest_source(
        flat, ["match_id", "team_id", "player_id"], tiebreak=["team_name", "player_name", "jersey_number"]
    )
    return one.drop("source_path").withColumn("_processed_at", run_time(processed_at)).select(
        *SILVER_LINEUP_COLUMNS
    )


def team_sides(match_records: DataFrame) -> DataFrame:
    """Both sides of every match record as (team_id, team_name) rows, one scan."""
    sides = F.array(
        F.struct(
            F.col("home_team.home_team_id").alias("team_id"),
            F.col("home_team.home_team_name").alias("team_name"),
        ),
        F.struct(
            F.col("away_team.away_team_id").alias("team_id"),
            F.col("away_team.away_team_name").alias("team_name"),
        ),
    )
    return match_records.select(F.inline(sides))


def silver_teams(match_records: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One row per team id seen on either side of any match record.

    Records with a null or repeated `match_id` count too. When one id carries
    several names, the greatest is kept so the choice is stable.
    """
    return (
        team_sides(match_records)
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.max("team_name").alias("team_name"))
        .withColumn("_processed_at", run_time(processed_at))
    )


# Jobs over a feeds root: (spark, root) -> DataFrame.


def silver_matches_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write, check and return the cleaned match table of the landed match feed."""
    return published(silver_matches(Feeds(spark, root).matches), "silver_matches")


def silver_events_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write, check and return the cleaned event table of the landed event feed."""
    return published(silver_events(Feeds(spark, root).events), "silver_events")


def silver_lineups_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write, check and return the cleaned lineup table of the landed lineup feed."""
    return published(silver_lineups(Feeds(spark, root).lineups), "silver_lineups")


def silver_teams_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the team dimension of the landed match feed."""
    return published(silver_teams(Feeds(spark, root).matches), "silver_teams")


# SQL of the expected result (DuckDB dialect) stating the cleaned tables without audit
# columns; the views are the feed tables under their own names.

SILVER_MATCHES_SQL = r"""
SELECT match_id,
       CASE WHEN regexp_matches(match_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(match_date AS DATE) END AS match_date,
       kick_off, CAST(match_week AS INTEGER) AS match_week,
       competition.competition_id AS competition_id, competition.competition_name AS competition_name,
       season.season_id AS season_id, season.season_name AS season_name,
       home_team.home_team_id AS home_team_id, home_team.home_team_name AS home_team_name,
       away_team.away_team_id AS away_team_id, away_team.away_team_name AS away_team_name,
       CAST(home_score AS INTEGER) AS home_score, CAST(away_score AS INTEGER) AS away_score,
       competition_stage.id AS stage_id, competition_stage.name AS stage_name,
       stadium.id AS stadium_id, stadium.name AS stadium_name,
       referee.id AS referee_id, referee.name AS referee_name,
       regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
       CASE WHEN home_score > away_score THEN home_team.home_team_name
            WHEN home_score < away_score THEN away_team.away_team_name
            ELSE 'Draw' END AS winner,
       CAST(home_score + away_score AS INTEGER) AS total_goals
FROM match_feed
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_path DESC, last_updated DESC) = 1
"""

SILVER_EVENTS_SQL = r"""
SELECT * EXCLUDE (source_path) FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
         id AS event_id, CAST("index" AS INTEGER) AS event_index, CAST(period AS INTEGER) AS period,
         "timestamp", CAST(minute AS INTEGER) AS minute, CAST(second AS INTEGER) AS second,
         type.id AS event_type_id, type.name AS event_type_name,
         team.id AS team_id, team.name AS team_name, player.id AS player_id, player.name AS player_name,
         position.id AS position_id, position.name AS position_name,
         CAST(possession AS INTEGER) AS possession,
         possession_team.id AS possession_team_id, possession_team.name AS possession_team_name,
         play_pattern.id AS play_pattern_id, play_pattern.name AS play_pattern_name,
         location[1] AS location_x, location[2] AS location_y, duration,
         coalesce(under_pressure, false) AS under_pressure, coalesce(counterpress, false) AS counterpress,
         pass.recipient.id AS pass_recipient_id, pass.recipient.name AS pass_recipient_name,
         pass.length AS pass_length, pass.angle AS pass_angle,
         pass.height.name AS pass_height, pass.outcome.name AS pass_outcome,
         pass.end_location[1] AS pass_end_x, pass.end_location[2] AS pass_end_y,
         shot.statsbomb_xg AS shot_xg, shot.outcome.name AS shot_outcome, shot.type.name AS shot_type,
         shot.body_part.name AS shot_body_part, shot.technique.name AS shot_technique,
         shot.end_location[1] AS shot_end_x, shot.end_location[2] AS shot_end_y,
         regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
         source_path
  FROM event_feed
)
WHERE event_id IS NOT NULL AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_path DESC, event_index DESC, shot_xg DESC NULLS LAST) = 1
"""

SILVER_LINEUPS_SQL = r"""
SELECT * EXCLUDE (source_path) FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
         team_id, team_name, p.player_id AS player_id, p.player_name AS player_name,
         p.player_nickname AS player_nickname, CAST(p.jersey_number AS INTEGER) AS jersey_number,
         p.country.id AS country_id, p.country.name AS country_name, p.cards AS cards,
         p.positions AS positions, regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
         source_path
  FROM (SELECT team_id, team_name, source_path, unnest(lineup) AS p FROM lineup_feed)
)
WHERE match_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, team_id, player_id
                           ORDER BY source_path DESC, team_name DESC, player_name DESC, jersey_number DESC) = 1
"""

SILVER_TEAMS_SQL = r"""
SELECT team_id, max(team_name) AS team_name
FROM (SELECT home_team.home_team_id AS team_id, home_team.home_team_name AS team_name FROM match_feed
      UNION ALL
      SELECT away_team.away_team_id, away_team.away_team_name FROM match_feed)
WHERE team_id IS NOT NULL
GROUP BY team_id
"""
