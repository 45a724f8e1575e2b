"""The whole job: landed feeds -> raw -> cleaned -> summary tables -> CSV exports.

Each layer reads the tables the previous layer wrote, so a stop part way is
repaired by running again: every table is fully replaced, never appended to.
Each cleaned and summary table is written once, checked as written, and only
published if it passes; until then readers see the version before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.bronze import BRONZE_TABLES, as_records, bronze_ingest
from touchline.plans.checks import publish
from touchline.plans.gold import (
    GOLD_MATCH_SUMMARY_SQL,
    GOLD_PLAYER_SUMMARY_SQL,
    GOLD_TEAM_SUMMARY_SQL,
    gold_match_summary,
    gold_player_summary,
    gold_team_summary,
)
from touchline.plans.quality import expected_counts, quarantine_events, quarantine_matches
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
from touchline.sources.tables import CheckFailed, TableStore, default_store, export_csv


__all__ = ["CheckFailed", "full_refresh", "gold_refresh", "silver_refresh"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def silver_refresh(store: TableStore, processed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the four cleaned tables from the raw tables, with their checks; row counts.

    Checks: match and event ids unique, no event without a match, lineups not
    empty, and as many matches and teams as the raw match records name. Rejected raw events and match records go to quarantine tables.
    """
    ts = processed_at or _now()
    spark = store.spark
    raw_matches = as_records(store.read("bronze_matches"), BRONZE_TABLES["bronze_matches"][1])
    raw_events = as_records(store.read("bronze_events"), BRONZE_TABLES["bronze_events"][1])
    raw_lineups = as_records(store.read("bronze_lineups"), BRONZE_TABLES["bronze_lineups"][1])
    tables = {
        "silver_matches": silver_matches(raw_matches, ts),
        "silver_events": silver_events(raw_events, ts),
        "silver_lineups": silver_lineups(raw_lineups, ts),
        "silver_teams": silver_teams(raw_matches, ts),
    }
    n_matches, n_teams = expected_counts(raw_matches)
    expected = {"silver_matches": n_matches, "silver_teams": n_teams}
    counts = [(name, publish(store, df, name, expected.get(name))) for name, df in tables.items()]
    store.write(quarantine_events(raw_events)[1], "quarantine_events")
    store.write(quarantine_matches(raw_matches)[1], "quarantine_matches")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


GOLD_TABLES = ("gold_team_summary", "gold_player_summary", "gold_match_summary")


def gold_refresh(store: TableStore, export_root: str, created_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the three summary tables from the cleaned tables, check, write and export them.

    The match summary must have a row for every cleaned match.
    """
    ts = created_at or _now()
    matches, events = store.read("silver_matches"), store.read("silver_events")
    tables = {
        "gold_team_summary": gold_team_summary(matches, ts),
        "gold_player_summary": gold_player_summary(events, ts),
        "gold_match_summary": gold_match_summary(matches, events, ts),
    }
    expected = {"gold_match_summary": matches.count()}
    counts = [(name, publish(store, df, name, expected.get(name))) for name, df in tables.items()]
    export_gold(store, export_root)
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_gold(store: TableStore, export_root: str) -> DataFrame:
    """Export each summary table as CSV under `export_root/<table>/`; rows written per table."""
    rows = [(t, export_csv(store.read(t), f"{export_root.rstrip('/')}/{t}")) for t in GOLD_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, rows_written bigint")


def full_refresh(feeds: Feeds, store: TableStore, export_root: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Raw, then cleaned, then summary tables and exports; one row count per table written."""
    ts = run_at or _now()
    bronze = [(r["table_name"], "bronze", r["row_count"]) for r in bronze_ingest(feeds, store, ts).collect()]
    silver = [(r["table_name"], "silver", r["row_count"]) for r in silver_refresh(store, ts).collect()]
    gold = [(r["table_name"], "gold", r["row_count"]) for r in gold_refresh(store, export_root, ts).collect()]
    return feeds.spark.createDataFrame(bronze + silver + gold, "table_name string, layer string, row_count bigint")


# Jobs over a feeds root: (spark, root) -> DataFrame.


def _exports(store: TableStore) -> str:
    return f"{store.root}/exports"


def silver_refresh_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables, then the cleaned tables with their checks."""
    store = default_store(spark)
    bronze_ingest(Feeds(spark, root), store)
    return silver_refresh(store)


def gold_refresh_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned tables, then the summary tables, checks and CSV exports."""
    store = default_store(spark)
    bronze_ingest(Feeds(spark, root), store)
    silver_refresh(store)
    return gold_refresh(store, _exports(store))


def full_refresh_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from the feeds."""
    store = default_store(spark)
    return full_refresh(Feeds(spark, root), store, _exports(store))


def csv_export_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Summary tables built from the feeds and exported as CSV; rows written per table."""
    store = default_store(spark)
    feeds = Feeds(spark, root)
    matches, events = silver_matches(feeds.matches), silver_events(feeds.events)
    ts = _now()
    store.write(gold_team_summary(matches, ts), "gold_team_summary")
    store.write(gold_player_summary(events, ts), "gold_player_summary")
    store.write(gold_match_summary(matches, events, ts), "gold_match_summary")
    return export_gold(store, _exports(store))


# SQL of the expected result (DuckDB dialect) over the feed tables.

_GM, _GP, _GT = GOLD_MATCH_SUMMARY_SQL, GOLD_PLAYER_SUMMARY_SQL, GOLD_TEAM_SUMMARY_SQL
_SE, _SL, _SM, _ST = SILVER_EVENTS_SQL, SILVER_LINEUPS_SQL, SILVER_MATCHES_SQL, SILVER_TEAMS_SQL
BRONZE_INGEST_SQL = """
SELECT 'bronze_competitions' AS table_name, count(*) AS row_count FROM competition_feed
UNION ALL SELECT 'bronze_matches', count(*) FROM match_feed
UNION ALL SELECT 'bronze_events', count(*) FROM event_feed
UNION ALL SELECT 'bronze_lineups', count(*) FROM lineup_feed
"""

SILVER_REFRESH_SQL = f"""
SELECT 'silver_matches' AS table_name, (SELECT count(*) FROM ({_SM})) AS row_count
UNION ALL SELECT 'silver_events', (SELECT count(*) FROM ({_SE}))
UNION ALL SELECT 'silver_lineups', (SELECT count(*) FROM ({_SL}))
UNION ALL SELECT 'silver_teams', (SELECT count(*) FROM ({_ST}))
"""

GOLD_REFRESH_SQL = f"""
SELECT 'gold_team_summary' AS table_name, (SELECT count(*) FROM ({_GT})) AS row_count
UNION ALL SELECT 'gold_player_summary', (SELECT count(*) FROM ({_GP}))
UNION ALL SELECT 'gold_match_summary', (SELECT count(*) FROM ({_GM}))
"""

FULL_REFRESH_SQL = f"""
SELECT table_name, 'bronze' AS layer, row_count FROM ({BRONZE_INGEST_SQL})
UNION ALL SELECT table_name, 'silver', row_count FROM ({SILVER_REFRESH_SQL})
UNION ALL SELECT table_name, 'gold', row_count FROM ({GOLD_REFRESH_SQL})
"""

CSV_EXPORT_SQL = f"SELECT table_name, row_count AS rows_written FROM ({GOLD_REFRESH_SQL})"
