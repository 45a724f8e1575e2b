"""Data quality: table checks, key counts, source checks and quarantine of bad rows.

Each check report is built from one aggregate per table, so a table is scanned
once for all of its checks, and the report is computed before any table is
published.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, file_match_id, iso_date
from touchline.operators.quarantine import mark_duplicates, split, with_reasons
from touchline.plans.checks import published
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
    team_sides,
)
from touchline.sources.feeds import Feeds
from touchline.sources.tables import stage


def _distinct_with_null(c: str) -> Column:
    """Distinct values of `c`, a null counting as one value."""
    return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def _check(table: str, name: str, observed: Column, expected: int, rule: str) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check_name"),
        observed.cast("bigint").alias("observed"),
        F.lit(expected).cast("bigint").alias("expected"),
        F.lit(rule).alias("rule"),
    )


def check_report(checks_per_table: Iterable[tuple[DataFrame, list[Column]]]) -> DataFrame:
    """Union of one aggregate per table; each aggregate yields that table's check rows.

    The report is stored at once, so that distinct keys are counted in small tasks, whatever the session's settings.
    """
    parts = []
    for df, checks in checks_per_table:
        parts.append(df.agg(F.array(*checks).alias("c")).select(F.inline("c")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    passed = F.when(F.col("rule") == "equals", F.col("observed") == F.col("expected")).otherwise(
        F.col("observed") >= F.col("expected")
    )
    return stage(report.withColumn("passed", F.coalesce(passed, F.lit(False))), "checks")


def quality_report(
    matches: DataFrame,
    events: DataFrame,
    lineups: DataFrame,
    teams: DataFrame,
    team_summary: DataFrame,
    player_summary: DataFrame,
    match_summary: DataFrame,
    expected_matches: int,
    expected_teams: int,
) -> DataFrame:
    """Row count, uniqueness, null key and coverage checks of the cleaned and summary tables."""
    m, t = expected_matches, expected_teams
    n = F.count(F.lit(1))
    return check_report(
        [
            (matches, [
                _check("silver_matches", "row_count", n, m, "equals"),
                _check("silver_matches", "duplicate_ids", n - F.count_distinct("match_id"), 0, "equals"),
            ]),
            (events, [
                _check("silver_events", "duplicate_ids", n - F.count_distinct("event_id"), 0, "equals"),
                _check("silver_events", "null_match_id", F.count_if(F.col("match_id").isNull()), 0, "equals"),
            ]),
            (lineups, [
                _check("silver_lineups", "distinct_matches", F.count_distinct("match_id"), m, "equals"),
                _check("silver_lineups", "row_count", n, 1, "at_least"),
            ]),
            (teams, [_check("silver_teams", "row_count", n, t, "equals")]),
            (team_summary, [_check("gold_team_summary", "row_count", n, t, "equals")]),
            (player_summary, [
                _check("gold_player_summary", "row_count", n, 1, "at_least"),
                _check("gold_player_summary", "goal_total", F.sum("goals"), 1, "at_least"),
            ]),
            (match_summary, [_check("gold_match_summary", "row_count", n, m, "equals")]),
        ]
    )


def expected_counts(match_records: DataFrame) -> tuple[int, int]:
    """Matches and teams the match feed announces: distinct match ids and team ids (two scalars)."""
    matches = match_records.agg(F.count_distinct("match_id")).first()[0]
    teams = team_sides(match_records).agg(F.count_distinct("team_id")).first()[0]
    return int(matches), int(teams)


def distinct_key_counts(matches: DataFrame, events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Rows and distinct key values (null as a value) of the cleaned tables."""

    def counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        rows = F.count(F.lit(1))
        structs = [
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     rows.alias("rows"), _distinct_with_null(c).cast("bigint").alias("distinct_values"))
            for c in cols
        ]
        return df.agg(F.array(*structs).alias("c")).select(F.inline("c"))

    return (
        counts(matches, "silver_matches", ["match_id"])
        .unionByName(counts(events, "silver_events", ["event_id", "match_id"]))
        .unionByName(counts(lineups, "silver_lineups", ["match_id", "player_id"]))
    )


def attributed_goals(player_summary: DataFrame) -> DataFrame:
    """Goals attributed to players: one row, null when the summary is empty."""
    return player_summary.agg(F.sum("goals").cast("bigint").alias("goals"))


def season_check(competitions: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """Whether competition C, season S is listed exactly once in the competitions feed."""
    pair = competitions.sparkSession.createDataFrame([(competition_id, season_id)], "competition_id long, season_id long")
    return season_checks(competitions, pair)


def latest_competition_names(competitions: DataFrame) -> DataFrame:
    """Names of each competition season from its most recently updated listing."""
    best = F.max_by(
        F.struct("competition_name", "season_name"), F.struct("match_updated", "competition_name", "season_name")
    )
    return competitions.groupBy("competition_id", "season_id").agg(best.alias("n")).select(
        "competition_id", "season_id", "n.competition_name", "n.season_name"
    )


def _record_sides(match_records: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team.home_team_name").alias("team_name")),
        F.struct(F.lit(1).alias("side"), F.col("away_team.away_team_name").alias("team_name")),
    )
    return match_records.select(
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
        "match_id",
        F.inline(sides),
    )


def source_profile(competitions: DataFrame, match_records: DataFrame) -> DataFrame:
    """Per competition season of the match feed: names, records, distinct matches and team names."""
    per_season = _record_sides(match_records).groupBy("competition_id", "season_id").agg(
        F.count_if(F.col("side") == 0).alias("match_records"),
        F.count_distinct("match_id").alias("unique_matches"),
        F.count_distinct("team_name").alias("team_names"),
    )
    names = latest_competition_names(competitions)
    joined = per_season.join(
        names,
        (per_season.competition_id == names.competition_id) & (per_season.season_id == names.season_id),
        "left",
    )
    return joined.select(
        per_season.competition_id, per_season.season_id, names.competition_name, names.season_name,
        "match_records", "unique_matches", "team_names",
    )


def team_names(match_records: DataFrame) -> DataFrame:
    """Distinct (competition, season, team name) over both sides of the match records."""
    return (
        _record_sides(match_records)
        .where(F.col("team_name").isNotNull())
        .select("competition_id", "season_id", "team_name")
        .distinct()
    )


def quarantine_events(event_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) raw events. Rejected rows carry `reasons`.

    Reasons: `null_event_id`, `no_match_id` (file name without a match id) and
    `duplicate` (another copy of the id is kept, the greatest `source_path`
    winning as in the cleaned table).
    """
    rows = event_records.select(
        F.col("id").alias("event_id"),
        file_match_id("source_path").alias("match_id"),
        base_name("source_path").alias("_source_file"),
        F.col("index").alias("event_index"),
        F.col("shot.statsbomb_xg").alias("_xg"),
        "source_path",
    )
    present = F.col("event_id").isNotNull() & F.col("match_id").isNotNull()
    marked = mark_duplicates(rows, ["event_id"], present, ["source_path", "event_index", "_xg"])
    reasoned = with_reasons(marked, [
        ("null_event_id", F.col("event_id").isNull()),
        ("no_match_id", F.col("match_id").isNull()),
        ("duplicate", F.col("_duplicate")),
    ])
    valid, rejected = split(reasoned)
    cols = ["event_id", "match_id", "_source_file", "event_index"]
    return valid.select(*cols), rejected.select(*cols, "reasons")


def quarantine_matches(match_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) raw match records: `null_match_id`, `bad_date`, `duplicate`."""
    rows = match_records.select(
        "match_id", "match_date", base_name("source_path").alias("_source_file"), "source_path",
        "last_updated", "home_score", "away_score",
    )
    order = ["source_path", "last_updated", "home_score", "away_score"]
    marked = mark_duplicates(rows, ["match_id"], F.col("match_id").isNotNull(), order)
    reasoned = with_reasons(marked, [
        ("null_match_id", F.col("match_id").isNull()),
        ("bad_date", iso_date("match_date").isNull()),
        ("duplicate", F.col("_duplicate")),
    ])
    valid, rejected = split(reasoned)
    cols = ["match_id", "match_date", "_source_file"]
    return valid.select(*cols), rejected.select(*cols, "reasons")


# Jobs over a feeds root: (spark, root) -> DataFrame.


def quality_report_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Checks of all cleaned and summary tables, expecting the matches and teams the feed lists."""
    feeds = Feeds(spark, root)
    records = feeds.matches
    m, t = expected_counts(records)
    matches, events = stage(silver_matches(records), "silver-matches"), stage(silver_events(feeds.events), "silver-events")
    return quality_report(
        matches, events, silver_lineups(feeds.lineups), silver_teams(records),
        gold_team_summary(matches), gold_player_summary(events), gold_match_summary(matches, events), m, t,
    )


def distinct_key_counts_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of the cleaned tables."""
    feeds = Feeds(spark, root)
    return distinct_key_counts(silver_matches(feeds.matches), silver_events(feeds.events), silver_lineups(feeds.lineups))


def attributed_goals_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Total player goals."""
    return attributed_goals(gold_player_summary(silver_events(Feeds(spark, root).events)))


def season_check_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Listing check of every competition season the match feed uses."""
    feeds = Feeds(spark, root)
    used = feeds.matches.select(
        F.col("competition.competition_id").alias("competition_id"), F.col("season.season_id").alias("season_id")
    ).where("competition_id IS NOT NULL AND season_id IS NOT NULL").distinct()
    return season_checks(feeds.competitions, used)


def season_checks(competitions: DataFrame, pairs: DataFrame) -> DataFrame:
    """`season_check` for many (competition_id, season_id) pairs at once, as one join."""
    listed = competitions.groupBy("competition_id", "season_id").agg(
        F.max("competition_name").alias("competition_name"),
        F.max("season_name").alias("season_name"),
        F.count(F.lit(1)).alias("listings"),
    )
    out = pairs.join(listed, ["competition_id", "season_id"], "left")
    return out.select(
        "competition_id", "season_id", "competition_name", "season_name",
        F.coalesce(F.col("listings"), F.lit(0)).alias("listings"),
    ).withColumn("passed", F.col("listings") == 1)


def source_profile_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the match feed per competition season."""
    feeds = Feeds(spark, root)
    return source_profile(feeds.competitions, feeds.matches)


def team_names_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Team names per competition season."""
    return team_names(Feeds(spark, root).matches)


def quarantine_events_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the quarantine table of raw events, with reasons."""
    return published(quarantine_events(Feeds(spark, root).events)[1], "quarantine_events")


def quarantine_matches_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the quarantine table of raw match records, with reasons."""
    return published(quarantine_matches(Feeds(spark, root).matches)[1], "quarantine_matches")


# SQL of the expected result (DuckDB dialect) over the feed tables.

_M = f"({SILVER_MATCHES_SQL})"
_E = f"({SILVER_EVENTS_SQL})"
_L = f"({SILVER_LINEUPS_SQL})"

_EXPECTED_SQL = """
(SELECT count(DISTINCT match_id) FROM match_feed) AS em,
(SELECT count(DISTINCT team_id) FROM (SELECT home_team.home_team_id AS team_id FROM match_feed
                                      UNION ALL SELECT away_team.away_team_id FROM match_feed)) AS et
"""

QUALITY_REPORT_SQL = f"""
WITH x AS (SELECT {_EXPECTED_SQL}),
obs AS (
  SELECT 'silver_matches' AS table_name, 'row_count' AS check_name, (SELECT count(*) FROM {_M}) AS observed, (SELECT em FROM x) AS expected, 'equals' AS rule
  UNION ALL SELECT 'silver_matches', 'duplicate_ids', (SELECT count(*) - count(DISTINCT match_id) FROM {_M}), 0, 'equals'
  UNION ALL SELECT 'silver_events', 'duplicate_ids', (SELECT count(*) - count(DISTINCT event_id) FROM {_E}), 0, 'equals'
  UNION ALL SELECT 'silver_events', 'null_match_id', (SELECT count(*) FILTER (WHERE match_id IS NULL) FROM {_E}), 0, 'equals'
  UNION ALL SELECT 'silver_lineups', 'distinct_matches', (SELECT count(DISTINCT match_id) FROM {_L}), (SELECT em FROM x), 'equals'
  UNION ALL SELECT 'silver_lineups', 'row_count', (SELECT count(*) FROM {_L}), 1, 'at_least'
  UNION ALL SELECT 'silver_teams', 'row_count', (SELECT count(*) FROM ({SILVER_TEAMS_SQL})), (SELECT et FROM x), 'equals'
  UNION ALL SELECT 'gold_team_summary', 'row_count', (SELECT count(*) FROM ({GOLD_TEAM_SUMMARY_SQL})), (SELECT et FROM x), 'equals'
  UNION ALL SELECT 'gold_player_summary', 'row_count', (SELECT count(*) FROM ({GOLD_PLAYER_SUMMARY_SQL})), 1, 'at_least'
  UNION ALL SELECT 'gold_player_summary', 'goal_total', (SELECT sum(goals) FROM ({GOLD_PLAYER_SUMMARY_SQL})), 1, 'at_least'
  UNION ALL SELECT 'gold_match_summary', 'row_count', (SELECT count(*) FROM ({GOLD_MATCH_SUMMARY_SQL})), (SELECT em FROM x), 'equals')
SELECT table_name, check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected, rule,
       coalesce(CASE WHEN rule = 'equals' THEN observed = expected ELSE observed >= expected END, false) AS passed
FROM obs
"""

DISTINCT_KEY_COUNTS_SQL = f"""
SELECT 'silver_matches' AS table_name, 'match_id' AS column_name, count(*) AS rows,
       count(DISTINCT match_id) + max(CAST(match_id IS NULL AS INTEGER)) AS distinct_values FROM {_M}
UNION ALL SELECT 'silver_events', 'event_id', count(*), count(DISTINCT event_id) + max(CAST(event_id IS NULL AS INTEGER)) FROM {_E}
UNION ALL SELECT 'silver_events', 'match_id', count(*), count(DISTINCT match_id) + max(CAST(match_id IS NULL AS INTEGER)) FROM {_E}
UNION ALL SELECT 'silver_lineups', 'match_id', count(*), count(DISTINCT match_id) + max(CAST(match_id IS NULL AS INTEGER)) FROM {_L}
UNION ALL SELECT 'silver_lineups', 'player_id', count(*), count(DISTINCT player_id) + max(CAST(player_id IS NULL AS INTEGER)) FROM {_L}
"""

ATTRIBUTED_GOALS_SQL = f"SELECT CAST(sum(goals) AS BIGINT) AS goals FROM ({GOLD_PLAYER_SUMMARY_SQL})"

SEASON_CHECK_SQL = """
WITH pairs AS (SELECT DISTINCT competition.competition_id AS competition_id, season.season_id AS season_id
               FROM match_feed WHERE competition.competition_id IS NOT NULL AND season.season_id IS NOT NULL),
listed AS (SELECT competition_id, season_id, max(competition_name) AS competition_name,
                  max(season_name) AS season_name, count(*) AS listings
           FROM competition_feed GROUP BY ALL)
SELECT p.competition_id, p.season_id, l.competition_name, l.season_name,
       coalesce(l.listings, 0) AS listings, coalesce(l.listings, 0) = 1 AS passed
FROM pairs p LEFT JOIN listed l USING (competition_id, season_id)
"""

SOURCE_PROFILE_SQL = """
WITH sides AS (
  SELECT competition.competition_id AS competition_id, season.season_id AS season_id, match_id,
         0 AS side, home_team.home_team_name AS team_name FROM match_feed
  UNION ALL
  SELECT competition.competition_id, season.season_id, match_id, 1, away_team.away_team_name FROM match_feed),
per AS (SELECT competition_id, season_id, count(*) FILTER (WHERE side = 0) AS match_records,
               count(DISTINCT match_id) AS unique_matches, count(DISTINCT team_name) AS team_names
        FROM sides GROUP BY competition_id, season_id),
names AS (SELECT competition_id, season_id, competition_name, season_name FROM competition_feed
          QUALIFY row_number() OVER (PARTITION BY competition_id, season_id
                                     ORDER BY match_updated DESC, competition_name DESC, season_name DESC) = 1)
SELECT per.competition_id, per.season_id, names.competition_name, names.season_name,
       match_records, unique_matches, team_names
FROM per LEFT JOIN names ON per.competition_id = names.competition_id AND per.season_id = names.season_id
"""

TEAM_NAMES_SQL = """
SELECT DISTINCT * FROM (
  SELECT competition.competition_id AS competition_id, season.season_id AS season_id,
         home_team.home_team_name AS team_name FROM match_feed
  UNION ALL
  SELECT competition.competition_id, season.season_id, away_team.away_team_name FROM match_feed)
WHERE team_name IS NOT NULL
"""

QUARANTINE_EVENTS_SQL = r"""
WITH r AS (
  SELECT id AS event_id, TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
         regexp_extract(source_path, '([^/]*)$', 1) AS _source_file, "index" AS event_index,
         shot.statsbomb_xg AS xg, source_path
  FROM event_feed),
k AS (
  SELECT *, CASE WHEN event_id IS NOT NULL AND match_id IS NOT NULL THEN
              row_number() OVER (PARTITION BY event_id, (event_id IS NOT NULL AND match_id IS NOT NULL)
                                 ORDER BY source_path DESC, event_index DESC, xg DESC NULLS LAST) > 1
            ELSE false END AS dup
  FROM r),
x AS (
  SELECT event_id, match_id, _source_file, event_index,
         list_filter([CASE WHEN event_id IS NULL THEN 'null_event_id' END,
                      CASE WHEN match_id IS NULL THEN 'no_match_id' END,
                      CASE WHEN dup THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM k)
SELECT * FROM x WHERE len(reasons) > 0
"""

QUARANTINE_MATCHES_SQL = r"""
WITH k AS (
  SELECT match_id, match_date, regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
         CASE WHEN match_id IS NOT NULL THEN
           row_number() OVER (PARTITION BY match_id, match_id IS NOT NULL
                              ORDER BY source_path DESC, last_updated DESC, home_score DESC NULLS LAST,
                                       away_score DESC NULLS LAST) > 1
         ELSE false END AS dup,
         CASE WHEN regexp_matches(match_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(match_date AS DATE) END AS d
  FROM match_feed),
x AS (
  SELECT match_id, match_date, _source_file,
         list_filter([CASE WHEN match_id IS NULL THEN 'null_match_id' END,
                      CASE WHEN d IS NULL THEN 'bad_date' END,
                      CASE WHEN dup THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM k)
SELECT * FROM x WHERE len(reasons) > 0
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one report: one aggregate per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the cleaned and summary tables built from the feeds."""
    feeds = Feeds(spark, root)
    records = feeds.matches
    matches, events = silver_matches(records), silver_events(feeds.events)
    return table_counts({
        "silver_matches": matches,
        "silver_events": events,
        "silver_lineups": silver_lineups(feeds.lineups),
        "silver_teams": silver_teams(records),
        "gold_team_summary": gold_team_summary(matches),
        "gold_player_summary": gold_player_summary(events),
        "gold_match_summary": gold_match_summary(matches, events),
    })


TABLE_COUNTS_SQL = f"""
SELECT 'silver_matches' AS table_name, (SELECT count(*) FROM {_M}) AS row_count
UNION ALL SELECT 'silver_events', (SELECT count(*) FROM {_E})
UNION ALL SELECT 'silver_lineups', (SELECT count(*) FROM {_L})
UNION ALL SELECT 'silver_teams', (SELECT count(*) FROM ({SILVER_TEAMS_SQL}))
UNION ALL SELECT 'gold_team_summary', (SELECT count(*) FROM ({GOLD_TEAM_SUMMARY_SQL}))
UNION ALL SELECT 'gold_player_summary', (SELECT count(*) FROM ({GOLD_PLAYER_SUMMARY_SQL}))
UNION ALL SELECT 'gold_match_summary', (SELECT count(*) FROM ({GOLD_MATCH_SUMMARY_SQL}))
"""
