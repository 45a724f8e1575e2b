"""Event files as a stream: raw ingest, first-copy deduplication and live team stats.

Sources are file streams with an explicit schema, all files that have landed
at a time unless `max_files` says otherwise. Progress lives in a checkpoint folder
on shared storage, so a stopped stream restarts where it stopped.

* Raw ingest appends to a Parquet file sink; the sink's own log makes the
  output exactly-once across restarts.
* Deduplication and live stats keep, for each micro-batch (`foreachBatch`), its
  first copy of every event id. Each batch writes only its own partition
  `epoch=<batch id>`, replacing it, so a batch replayed after a failure
  rewrites the same rows instead of adding them. The copy from the least
  `source_path` (earliest landing batch) of all epochs counts, found on
  reading: files may land in any order, and a batch costs only its own rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, file_match_id
from touchline.operators.dedup import keep_earliest_source
from touchline.plans.gold import in_play, is_type, xg_sum
from touchline.session import work_dir
from touchline.sources.feeds import EVENT_SCHEMA, with_source_path


def event_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream of event records (with `source_path`) from Parquet files landing in `folder`."""
    reader = spark.readStream.schema(with_source_path(EVENT_SCHEMA))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, root: str, feed: str = "event_feed.parquet") -> DataFrame:
    """Stream of the event feed under `root`, stored as one file or as a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{feed}")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return event_stream(spark, f"{root}/{feed}")
    return event_stream(spark, root, feed)


def raw_event_rows(records: DataFrame) -> DataFrame:
    """Feed fields plus `_source_file` and the file-name `match_id`, copies kept."""
    fields = [c for c in records.columns if c != "source_path"]
    return records.select(
        *fields, base_name("source_path").alias("_source_file"), file_match_id("source_path").alias("match_id")
    )


def ingest_stream(records: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every streamed record to the raw events file sink until no input is left."""
    query = (
        raw_event_rows(records).writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_copies(batch: DataFrame) -> DataFrame:
    """Within a batch: one row per event id from the least `source_path`, ids and match present."""
    rows = batch.select(
        F.col("id").alias("event_id"),
        file_match_id("source_path").alias("match_id"),
        base_name("source_path").alias("_source_file"),
        "source_path",
        F.col("team.id").alias("team_id"),
        F.col("period").alias("period"),
        F.col("type.name").alias("event_type_name"),
        F.col("shot.statsbomb_xg").alias("shot_xg"),
    ).where(F.col("event_id").isNotNull() & F.col("match_id").isNotNull())
    return keep_earliest_source(rows, ["event_id"], tiebreak=["shot_xg", "event_type_name"])


def collect_first_copies(records: DataFrame, copies: str, checkpoint: str) -> None:
    """Add the first copies of each micro-batch to the folder `copies` until no input is left."""

    def add(batch: DataFrame, epoch: int) -> None:
        writer = first_copies(batch).withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(copies)

    query = records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def distinct_events(spark: SparkSession, copies: str) -> DataFrame:
    """One row per event id seen so far, from its copy with the least `source_path`."""
    return keep_earliest_source(spark.read.parquet(copies), ["event_id"], tiebreak=["shot_xg", "event_type_name"])


def live_team_stats(events: DataFrame) -> DataFrame:
    """Passes, shots and xG per (match_id, team_id) of distinct events, periods 1-4."""
    return (
        events.where(F.col("team_id").isNotNull() & in_play())
        .groupBy("match_id", "team_id")
        .agg(F.count_if(is_type("Pass")).alias("passes"), F.count_if(is_type("Shot")).alias("shots"),
             xg_sum().alias("xg"))
    )


# Jobs over a feeds root: (spark, root) -> DataFrame. `state` is the folder that
# keeps a stream's progress and rows. Name one on shared storage to go on where an
# earlier application stopped; the default lasts as long as this application.


def _state(spark: SparkSession, root: str, job: str) -> str:
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{job}-{key}"


def event_stream_ingest_from_feeds(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the event feed into the raw events table, which holds each row exactly once."""
    state = state or _state(spark, root, "event_stream_ingest")
    ingest_stream(feed_stream(spark, root), f"{state}/bronze_events", f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/bronze_events").select(
        "_source_file", "match_id", F.col("id").alias("event_id"), F.col("index").alias("event_index")
    )


def stream_event_dedup_from_feeds(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the event feed, keeping one row for each event id."""
    state = state or _state(spark, root, "stream_event_dedup")
    collect_first_copies(feed_stream(spark, root), f"{state}/copies", f"{state}/checkpoint")
    return distinct_events(spark, f"{state}/copies").select("event_id", "match_id", "_source_file")


def live_team_match_stats_from_feeds(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the event feed, keeping per match and team passes, shots and xG current."""
    state = state or _state(spark, root, "live_team_match_stats")
    collect_first_copies(feed_stream(spark, root), f"{state}/copies", f"{state}/checkpoint")
    return live_team_stats(distinct_events(spark, f"{state}/copies"))


# SQL of the expected result (DuckDB dialect) over the feed tables.

EVENT_STREAM_INGEST_SQL = r"""
SELECT regexp_extract(source_path, '([^/]*)$', 1) AS _source_file,
       TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
       id AS event_id, "index" AS event_index
FROM event_feed
"""

_FIRST_COPIES_SQL = r"""
SELECT * FROM (
  SELECT id AS event_id, TRY_CAST(NULLIF(regexp_extract(source_path, '(\d+)\.json$', 1), '') AS BIGINT) AS match_id,
         regexp_extract(source_path, '([^/]*)$', 1) AS _source_file, source_path, team.id AS team_id, period,
         type.name AS event_type_name, shot.statsbomb_xg AS shot_xg
  FROM event_feed)
WHERE event_id IS NOT NULL AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_path, shot_xg NULLS LAST, event_type_name NULLS LAST) = 1
"""

STREAM_EVENT_DEDUP_SQL = f"SELECT event_id, match_id, _source_file FROM ({_FIRST_COPIES_SQL})"

LIVE_TEAM_MATCH_STATS_SQL = f"""
SELECT match_id, team_id, count(*) FILTER (WHERE event_type_name = 'Pass') AS passes,
       count(*) FILTER (WHERE event_type_name = 'Shot') AS shots, sum(coalesce(shot_xg, 0)) AS xg
FROM ({_FIRST_COPIES_SQL}) WHERE team_id IS NOT NULL AND coalesce(period <= 4, false)
GROUP BY match_id, team_id
"""
