"""Batch history and incremental merges.

`bronze_history` keeps every raw event load by landing batch; reloading a batch
replaces only the rows of that batch. The upserts merge batches by
key with the rule of the cleaned tables (latest record wins), so applying
batches one by one, all at once, or one twice gives the same rows. The match
state is small and rewritten as a new version; events stay with
their batch, and the latest copy of each is found on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, batch_of, file_match_id
from touchline.operators.dedup import keep_latest_source
from touchline.sources.feeds import Feeds
from touchline.sources.tables import TableStore, default_store


def history_rows(event_records: DataFrame) -> DataFrame:
    """Raw events with batch_id, base file name and file-name match id, copies kept."""
    fields = [c for c in event_records.columns if c != "source_path"]
    return event_records.select(
        batch_of("source_path").alias("batch_id"),
        base_name("source_path").alias("_source_file"),
        file_match_id("source_path").alias("match_id"),
        *fields,
    )


def load_history(store: TableStore, event_records: DataFrame, batches: list[str] | None = None) -> int:
    """Write the chosen batches (all when None) into `bronze_history`, replacing only those batches."""
    rows = history_rows(event_records)
    if batches is not None:
        rows = rows.where(F.col("batch_id").isin(batches))
    return store.replace(rows, "bronze_history", "batch_id")


def latest_batch(event_records: DataFrame) -> str | None:
    """The greatest landing batch of the records (one scalar)."""
    return event_records.agg(F.max(batch_of("source_path"))).first()[0]


MATCH_STATE_SCHEMA = (
    "match_id bigint, last_updated string, home_score bigint, away_score bigint, match_status string, "
    "source_path string, sources array<string>"
)


def _match_candidates(match_records: DataFrame) -> DataFrame:
    rank = F.struct("last_updated", "source_path")
    rec = F.struct("last_updated", "home_score", "away_score", "match_status", "source_path")
    return (
        match_records.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.max_by(rec, rank).alias("r"), F.collect_set("source_path").alias("sources"))
        .select("match_id", "r.*", "sources")
    )


def merge_matches(current: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """Merge match records into the current state: the greatest (last_updated, source_path) wins.

    `sources` keeps the distinct landed files of each match, so a batch applied
    twice changes nothing. Scores may be null; a newer record still replaces.
    """
    incoming = _match_candidates(batch_records)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    rank = F.struct("last_updated", "source_path")
    rec = F.struct("last_updated", "home_score", "away_score", "match_status", "source_path")
    return both.groupBy("match_id").agg(
        F.max_by(rec, rank).alias("r"), F.array_distinct(F.flatten(F.collect_list("sources"))).alias("sources")
    ).select("match_id", "r.*", F.array_sort("sources").alias("sources"))


def apply_match_batch(store: TableStore, batch_records: DataFrame) -> None:
    """Merge one batch of match records into the stored `matches_current` table."""
    name = "matches_current"
    exists = store.exists(name)
    merged = merge_matches(store.read(name) if exists else None, batch_records)
    store.write(merged, name)


def matches_view(state: DataFrame) -> DataFrame:
    """match_id, the winning record's fields and `updates`, the distinct files holding the match."""
    return state.select(
        "match_id", "last_updated", "home_score", "away_score", "match_status", F.size("sources").cast("bigint").alias("updates")
    )


EVENT_ORDER = ["shot_xg", "event_type_name"]


def apply_event_batch(store: TableStore, batch_records: DataFrame) -> None:
    """Store the events of whole landing batches, one row per event id and batch.

    Only the rows of these batches are written, so a batch costs its own
    size however large the table is, and applying it again changes nothing.
    """
    events = batch_records.select(
        batch_of("source_path").alias("batch_id"),
        F.col("id").alias("event_id"),
        file_match_id("source_path").alias("match_id"),
        F.col("type.name").alias("event_type_name"),
        F.col("shot.statsbomb_xg").alias("shot_xg"),
        base_name("source_path").alias("_source_file"),
        "source_path",
    ).where(F.col("event_id").isNotNull() & F.col("match_id").isNotNull())
    store.replace(keep_latest_source(events, ["batch_id", "event_id"], tiebreak=EVENT_ORDER), "event_batches", "batch_id")


def current_events(store: TableStore) -> DataFrame:
    """One row per event id over all stored batches; the greatest `source_path` wins."""
    return keep_latest_source(store.read("event_batches"), ["event_id"], tiebreak=EVENT_ORDER)


# Jobs over a feeds root: (spark, root) -> DataFrame.


def bronze_history_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch into a new history, load the latest batch again, and read the history."""
    store = default_store(spark)
    records = Feeds(spark, root).events
    load_history(store, records)
    load_history(store, records, [latest_batch(records)])
    return store.read("bronze_history").select(
        "batch_id", "_source_file", "match_id", F.col("id").alias("event_id"),
        F.col("index").alias("event_index"), "period",
    )


def matches_upsert_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Merge all match records, then the latest batch again, into the match state table."""
    store = default_store(spark)
    records = Feeds(spark, root).matches
    apply_match_batch(store, records)
    apply_match_batch(store, records.where(batch_of("source_path") == latest_batch(records)))
    return matches_view(store.read("matches_current"))


def events_upsert_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Merge all event batches, then the latest batch again, into the event state table."""
    store = default_store(spark)
    records = Feeds(spark, root).events
    apply_event_batch(store, records)
    apply_event_batch(store, records.where(batch_of("source_path") == latest_batch(records)))
    return current_events(store).select("event_id", "match_id", "event_type_name", "shot_xg", "_source_file")


# SQL of the expected result (DuckDB dialect) over the feed tables.

BRONZE_HISTORY_SQL = r"""
SELECT split_part(source_path, '/', 2) AS batch_id, regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
       TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
       id AS event_id, "index" AS event_index, period
FROM event_feed
"""

MATCHES_UPSERT_SQL = """
SELECT match_id, last_updated, home_score, away_score, match_status,
       (SELECT count(DISTINCT f.source_path) FROM match_feed f WHERE f.match_id = m.match_id) AS updates
FROM match_feed m
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC, source_path DESC) = 1
"""

EVENTS_UPSERT_SQL = r"""
SELECT event_id, match_id, event_type_name, shot_xg, _source_file FROM (
  SELECT id AS event_id, TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
         type.name AS event_type_name, shot.statsbomb_xg AS shot_xg,
         regexp_extract(source_path, '([^/]*)$', 1) AS _source_file, source_path
  FROM event_feed)
WHERE event_id IS NOT NULL AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_path DESC, shot_xg DESC NULLS LAST,
                                                         event_type_name DESC NULLS LAST) = 1
"""
