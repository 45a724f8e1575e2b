"""Landing: which files to copy, copying them, and what has landed.

The manifest, inventory and gap reports are DataFrame jobs over the feeds and
the listing of landed files. Copying is the one place where Python runs per
file on executors: the manifest is spread over `parallelism` partitions, which
bounds how many copies run at once, and each task streams its files from the
source to landing storage. A copy is repeatable (same source, same
destination), so a retried task does no harm.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, batch_of, file_match_id
from touchline.sources.feeds import Feeds
from touchline.sources.files import CHUNK, put_file, storage

REQUIRED_MATCH_FEEDS = ("events", "lineups")
OPTIONAL_MATCH_FEEDS = ("three-sixty",)


def pairs_frame(spark: SparkSession, pairs: Iterable[tuple[int, int]] | DataFrame) -> DataFrame:
    if isinstance(pairs, DataFrame):
        return pairs.select("competition_id", "season_id")
    return spark.createDataFrame(list(pairs), "competition_id bigint, season_id bigint")


def landing_manifest(
    competitions: DataFrame, match_records: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Every file to land for the chosen (competition_id, season_id) pairs.

    One row for the competitions file, one season file per chosen pair that
    the competitions feed lists, and events, lineups and freeze-frame files
    per distinct match of a chosen pair. Columns: feed, source, destination,
    required (false only for the optional freeze-frame feed).
    """
    spark = competitions.sparkSession
    chosen = pairs.select("competition_id", "season_id").distinct()
    fixed = spark.createDataFrame(
        [("competitions", "competitions.json", "competitions/competitions.json", True)],
        "feed string, source string, destination string, required boolean",
    )
    listed = competitions.select("competition_id", "season_id").distinct().join(
        chosen, ["competition_id", "season_id"], "left_semi"
    )
    seasons = listed.select(
        F.lit("matches").alias("feed"),
        F.format_string("matches/%d/%d.json", "competition_id", "season_id").alias("source"),
        F.format_string("matches/matches_%d_%d.json", "competition_id", "season_id").alias("destination"),
        F.lit(True).alias("required"),
    )
    match_ids = (
        match_records.select(
            "match_id",
            F.col("competition.competition_id").alias("competition_id"),
            F.col("season.season_id").alias("season_id"),
        )
        .where(F.col("match_id").isNotNull())
        .join(chosen, ["competition_id", "season_id"], "left_semi")
        .select("match_id")
        .distinct()
    )
    feeds = F.array(
        *[F.struct(F.lit(f).alias("feed"), F.lit(True).alias("required")) for f in REQUIRED_MATCH_FEEDS],
        *[F.struct(F.lit(f).alias("feed"), F.lit(False).alias("required")) for f in OPTIONAL_MATCH_FEEDS],
    )
    per_match = match_ids.select("match_id", F.inline(feeds)).select(
        "feed",
        F.format_string("%s/%d.json", "feed", "match_id").alias("source"),
        F.format_string("%s/%d.json", "feed", "match_id").alias("destination"),
        "required",
    )
    return fixed.unionByName(seasons).unionByName(per_match)


def list_landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """The listing of a landing folder: source_path, feed, size_bytes, landed_at.

    Uses the `binaryFile` source without its `content` column, so files are
    listed, not read. `source_path` is relative to the landing root's parent
    (`landing/<batch>/<feed>/<file>`); `feed` is the folder above the file and
    `landed_at` the file's modification time. Spark's file listing skips
    zero-length files, so empty landings are known only from the copier's
    status rows.
    """
    root = landing_root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    leaf = F.regexp_extract(F.lit(root), r"([^/]+)$", 1)
    tail = F.regexp_extract("path", r"([^/]+/[^/]+/[^/]+)$", 1)
    return files.select(
        F.concat_ws("/", leaf, tail).alias("source_path"),
        F.get(F.split(tail, "/"), 1).alias("feed"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def _landed_match_files(landed_files: DataFrame) -> DataFrame:
    return landed_files.select(
        "feed",
        F.when(base_name("source_path").rlike(r"^(0|[1-9]\d*)\.json$"), file_match_id("source_path")).alias("match_id"),
        "size_bytes",
        "landed_at",
        batch_of("source_path").alias("batch_id"),
    )


def landing_inventory(landed_files: DataFrame) -> DataFrame:
    """Per feed: files, JSON files, empty files, bytes and first and last landing time."""
    name = base_name("source_path")
    return landed_files.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(name.endswith(".json")).alias("json_files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def expected_match_files(match_records: DataFrame) -> DataFrame:
    """(match_id, feed, required) of every per-match file the match feed announces.

    Events and lineups for every distinct match; freeze frames when a record of
    the match says its 360 data is available.
    """
    per_match = (
        match_records.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.max(F.coalesce(F.col("match_status_360") == "available", F.lit(False))).alias("has_360"))
    )
    feeds = F.array(
        F.struct(F.lit("events").alias("feed"), F.lit(True).alias("required"), F.lit(True).alias("_on")),
        F.struct(F.lit("lineups").alias("feed"), F.lit(True).alias("required"), F.lit(True).alias("_on")),
        F.struct(F.lit("three-sixty").alias("feed"), F.lit(False).alias("required"), F.col("has_360").alias("_on")),
    )
    return per_match.select("match_id", F.inline(feeds)).where("_on").drop("_on")


def landing_gaps(match_records: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Expected per-match files that have not landed non-empty: match_id, feed, required."""
    landed = (
        _landed_match_files(landed_files)
        .where((F.col("size_bytes") > 0) & F.col("match_id").isNotNull())
        .select("match_id", "feed")
    )
    return expected_match_files(match_records).join(landed, ["match_id", "feed"], "left_anti")


class MissingRequiredFiles(RuntimeError):
    """Raised when required files are missing from landing."""


def require_complete(gaps: DataFrame) -> DataFrame:
    """Fail when any required file is missing; otherwise return the (optional) gaps.

    Only a count and a few example names reach the driver.
    """
    required = gaps.where("required")
    n = required.count()
    if n:
        sample = [f"{r['feed']}/{r['match_id']}.json" for r in required.limit(5).collect()]
        raise MissingRequiredFiles(f"{n} required files missing, e.g. {sample}")
    return gaps


def late_deliveries(landed_files: DataFrame) -> DataFrame:
    """Per-match files landed in two or more batches, with first and last landing times."""
    files = _landed_match_files(landed_files).where(
        F.col("match_id").isNotNull() & ~F.col("feed").isin("matches", "competitions")
    )
    return (
        files.groupBy("match_id", "feed")
        .agg(
            F.count_distinct("batch_id").alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        )
        .where(F.col("deliveries") >= 2)
    )


# Copying.

FETCH_STATUS_SCHEMA = (
    "feed string, source string, destination string, required boolean, "
    "bytes bigint, status string, error string"
)


def _copy_one(source_url: str, destination: str, timeout: float) -> int:
    """Copy one file byte for byte; returns the bytes written."""
    files, path = storage(destination)
    if urlparse(source_url).scheme in ("http", "https"):
        source = urllib.request.urlopen(source_url, timeout=timeout)
    else:
        source_files, source_path = storage(source_url)
        source = source_files.open_input_stream(source_path)
    with source:
        return put_file(files, path, iter(lambda: source.read(CHUNK), b""))[0]


def _copier(source_base: str, landing_root: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                src = f"{source_base.rstrip('/')}/{rec.source}"
                dest = f"{landing_root.rstrip('/')}/{rec.destination}"
                try:
                    n = _copy_one(src, dest, timeout)
                    out.append((rec.feed, rec.source, rec.destination, rec.required, n, "copied", None))
                except FileNotFoundError as e:
                    out.append((rec.feed, rec.source, rec.destination, rec.required, 0, "missing", str(e)))
                except urllib.error.HTTPError as e:
                    status = "missing" if e.code == 404 else "failed"
                    out.append((rec.feed, rec.source, rec.destination, rec.required, 0, status, str(e)))
                except (OSError, ValueError) as e:
                    out.append((rec.feed, rec.source, rec.destination, rec.required, 0, "failed", str(e)))
            yield pd.DataFrame(
                out, columns=["feed", "source", "destination", "required", "bytes", "status", "error"]
            )

    return run


def fetch_manifest(
    manifest: DataFrame,
    source_base: str,
    landing_root: str,
    parallelism: int = 5,
    timeout: float = 120.0,
) -> DataFrame:
    """Copy every manifest file from `source_base` to `landing_root`, one status row per file.

    `parallelism` partitions bound the concurrent copies. Landing storage must
    be shared by all executors (a mounted or object-store path). The status
    rows are computed once and checked with `require_fetched`.
    """
    spread = manifest.repartition(parallelism, "destination")
    return spread.mapInPandas(_copier(source_base, landing_root, timeout), FETCH_STATUS_SCHEMA)


def require_fetched(status: DataFrame) -> DataFrame:
    """Fail the run when a required file was not copied; returns the status rows."""
    bad = status.where(F.col("required") & (F.col("status") != "copied"))
    n = bad.count()
    if n:
        sample = [r["source"] for r in bad.limit(5).collect()]
        raise MissingRequiredFiles(f"{n} required files not copied, e.g. {sample}")
    return status


# Jobs over a feeds root: (spark, root) -> DataFrame.


def _used_pairs(match_records: DataFrame) -> DataFrame:
    return match_records.select(
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
    ).where("competition_id IS NOT NULL AND season_id IS NOT NULL").distinct()


def landing_manifest_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Manifest for every competition season the match feed uses."""
    feeds = Feeds(spark, root)
    return landing_manifest(feeds.competitions, feeds.matches, _used_pairs(feeds.matches))


def landing_inventory_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the landed files listing."""
    return landing_inventory(Feeds(spark, root).landed_files)


def landing_gaps_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-match files announced but not landed (the report; `require_complete` fails a run)."""
    feeds = Feeds(spark, root)
    return landing_gaps(feeds.matches, feeds.landed_files)


def late_deliveries_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-match files delivered in several batches."""
    return late_deliveries(Feeds(spark, root).landed_files)


# SQL of the expected result (DuckDB dialect) over the feed tables.

LANDING_MANIFEST_SQL = """
WITH chosen AS (SELECT DISTINCT competition.competition_id AS competition_id, season.season_id AS season_id
                FROM match_feed WHERE competition.competition_id IS NOT NULL AND season.season_id IS NOT NULL),
ms AS (SELECT DISTINCT match_id FROM match_feed
       WHERE match_id IS NOT NULL
         AND (competition.competition_id, season.season_id) IN (SELECT (competition_id, season_id) FROM chosen))
SELECT 'competitions' AS feed, 'competitions.json' AS source, 'competitions/competitions.json' AS destination,
       true AS required
UNION ALL
SELECT DISTINCT 'matches', format('matches/{}/{}.json', competition_id, season_id),
       format('matches/matches_{}_{}.json', competition_id, season_id), true
FROM competition_feed WHERE (competition_id, season_id) IN (SELECT (competition_id, season_id) FROM chosen)
UNION ALL
SELECT f.feed, format('{}/{}.json', f.feed, match_id), format('{}/{}.json', f.feed, match_id), f.required
FROM ms, (VALUES ('events', true), ('lineups', true), ('three-sixty', false)) f(feed, required)
"""

LANDING_INVENTORY_SQL = """
SELECT feed, count(*) AS files,
       count(*) FILTER (WHERE regexp_extract(source_path, '([^/]*)$', 1) LIKE '%.json') AS json_files,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landed_files GROUP BY feed
"""

_LANDED_MATCH_FILES_SQL = r"""
SELECT feed, size_bytes, landed_at, split_part(source_path, '/', 2) AS batch_id,
       CASE WHEN regexp_matches(regexp_extract(source_path, '([^/]*)$', 1), '^(0|[1-9]\d*)\.json$')
            THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END AS match_id
FROM landed_files
"""

LANDING_GAPS_SQL = f"""
WITH m AS (SELECT match_id, bool_or(coalesce(match_status_360 = 'available', false)) AS has_360
           FROM match_feed WHERE match_id IS NOT NULL GROUP BY match_id),
expected AS (
  SELECT match_id, 'events' AS feed, true AS required FROM m
  UNION ALL SELECT match_id, 'lineups', true FROM m
  UNION ALL SELECT match_id, 'three-sixty', false FROM m WHERE has_360),
landed AS (SELECT DISTINCT match_id, feed FROM ({_LANDED_MATCH_FILES_SQL})
           WHERE size_bytes > 0 AND match_id IS NOT NULL)
SELECT e.* FROM expected e ANTI JOIN landed l ON e.match_id = l.match_id AND e.feed = l.feed
"""

LATE_DELIVERIES_SQL = f"""
SELECT match_id, feed, count(DISTINCT batch_id) AS deliveries, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM ({_LANDED_MATCH_FILES_SQL})
WHERE match_id IS NOT NULL AND feed NOT IN ('matches', 'competitions')
GROUP BY match_id, feed HAVING count(DISTINCT batch_id) >= 2
"""
