"""Raw (bronze) tables: every landed record, unchanged, with lineage.

Nothing is dropped or deduplicated here; copies stay so that the cleaned
tables can decide between them. Besides the lineage columns of the raw
tables, the stored tables keep `_source_path`, the full landed path, since the
landing batch in it decides which copy of a record is the latest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.feeds import Feeds, with_lineage
from touchline.sources.tables import TableStore, default_store

SOURCE_SYSTEM = "open-football-data"

# Raw table -> (feed name, whether match_id comes from the file name).
BRONZE_TABLES = {
    "bronze_competitions": ("competitions", False),
    "bronze_matches": ("matches", False),
    "bronze_events": ("events", True),
    "bronze_lineups": ("lineups", True),
}


def bronze_table(
    records: DataFrame,
    feed: str,
    with_match_id: bool,
    source_system: str = SOURCE_SYSTEM,
    ingested_at: dt.datetime | None = None,
    keep_path: bool = True,
) -> DataFrame:
    """Feed records with lineage; `_source_path` is kept for the stored table."""
    out = with_lineage(
        records.withColumn("_source_path", F.col("source_path")), source_system, feed, ingested_at, with_match_id
    )
    if keep_path:
        cols = [c for c in out.columns if c != "_source_path"] + ["_source_path"]
        return out.select(*cols)
    return out.drop("_source_path")


def as_records(bronze: DataFrame, derived_match_id: bool) -> DataFrame:
    """Stored raw rows back as feed records with `source_path`, for the cleaned tables.

    `derived_match_id` drops the file-name `match_id` that per-match feeds get
    in bronze; the cleaned tables derive it again from the path.
    """
    lineage = {"_source_system", "_source_name", "_source_file", "_ingested_at", "_source_path"}
    if derived_match_id:
        lineage.add("match_id")
    fields = [c for c in bronze.columns if c not in lineage]
    return bronze.select(*fields, F.col("_source_path").alias("source_path"))


def bronze_ingest(
    feeds: Feeds,
    store: TableStore,
    ingested_at: dt.datetime | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Write the four raw tables, replacing earlier contents; one row count per table."""
    ts = ingested_at or dt.datetime.now(dt.timezone.utc)
    counts = []
    for table, (feed, with_id) in BRONZE_TABLES.items():
        df = bronze_table(feeds.feed(feed), feed, with_id, source_system, ts)
        counts.append((table, store.write(df, table)))
    return feeds.spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_frames(feeds: Feeds, store: TableStore, ingested_at: dt.datetime | None = None) -> int:
    """Write the raw freeze-frame table; matches without the optional feed simply have no rows."""
    df = bronze_table(feeds.frames, "three-sixty", True, ingested_at=ingested_at)
    return store.write(df, "bronze_frames")


# Jobs over a feeds root: (spark, root) -> DataFrame.


def bronze_ingest_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load the four feeds into raw tables in the warehouse and report row counts."""
    return bronze_ingest(Feeds(spark, root), default_store(spark))


def bronze_competitions_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw competitions with lineage, as written to its table."""
    store = default_store(spark)
    store.write(bronze_table(Feeds(spark, root).competitions, "competitions", False), "bronze_competitions")
    return store.read("bronze_competitions").drop("_source_path")


def bronze_events_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with lineage and file-name match id, as written to its table."""
    store = default_store(spark)
    store.write(bronze_table(Feeds(spark, root).events, "events", True), "bronze_events")
    return store.read("bronze_events").drop("_source_path")


def bronze_frames_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw freeze frames with lineage and file-name match id, as written to its table."""
    store = default_store(spark)
    ingest_frames(Feeds(spark, root), store)
    return store.read("bronze_frames").drop("_source_path")
