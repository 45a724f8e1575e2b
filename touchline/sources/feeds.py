"""Feed schemas and readers.

A feed is a set of landed JSON files, one array of records per file, kept with
the path of the file each record came from (`source_path`). The same records
may also be stored as one Parquet table per feed; both forms load into the same
typed DataFrames, so every builder downstream is format-blind.

Schemas are explicit DDL strings: inference costs a pass over the data and depends on the
files, so a field absent from every file would otherwise vanish.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import base_name, file_match_id

REF = "struct<id:bigint,name:string>"
LABEL = "struct<name:string>"

COMPETITION_SCHEMA = (
    "competition_id bigint, season_id bigint, country_name string, competition_name string, "
    "competition_gender string, competition_youth boolean, competition_international boolean, "
    "season_name string, match_updated string, match_updated_360 string, "
    "match_available string, match_available_360 string"
)


def _side(prefix: str) -> str:
    manager = f"struct<id:bigint,name:string,nickname:string,dob:string,country:{REF}>"
    return (
        f"struct<{prefix}_id:bigint,{prefix}_name:string,{prefix}_gender:string,"
        f"{prefix}_group:string,country:{REF},managers:array<{manager}>>"
    )


MATCH_SCHEMA = (
    "match_id bigint, match_date string, kick_off string, "
    "competition struct<competition_id:bigint,country_name:string,competition_name:string>, "
    "season struct<season_id:bigint,season_name:string>, "
    f"home_team {_side('home_team')}, away_team {_side('away_team')}, "
    "home_score bigint, away_score bigint, match_status string, match_status_360 string, "
    "last_updated string, last_updated_360 string, "
    "metadata struct<data_version:string,shot_fidelity_version:string,xy_fidelity_version:string>, "
    f"match_week bigint, competition_stage {REF}, "
    f"stadium struct<id:bigint,name:string,country:{REF}>, "
    f"referee struct<id:bigint,name:string,country:{REF}>"
)

EVENT_SCHEMA = (
    "id string, index bigint, period bigint, timestamp string, minute bigint, second bigint, "
    f"type {REF}, possession bigint, possession_team {REF}, play_pattern {REF}, "
    f"team {REF}, player {REF}, position {REF}, location array<double>, duration double, "
    "under_pressure boolean, counterpress boolean, "
    f"pass struct<recipient:{REF},length:double,angle:double,height:{LABEL},"
    f"outcome:{LABEL},end_location:array<double>>, "
    f"shot struct<statsbomb_xg:double,outcome:{LABEL},type:{LABEL},body_part:{LABEL},"
    f"technique:{LABEL},end_location:array<double>>"
)

CARD = "struct<time:string,card_type:string,reason:string,period:bigint>"
STINT = (
    "struct<position_id:bigint,position:string,from_time:string,to_time:string,"
    "from_period:bigint,to_period:bigint,start_reason:string,end_reason:string>"
)
LINEUP_SCHEMA = (
    "team_id bigint, team_name string, "
    "lineup array<struct<player_id:bigint,player_name:string,player_nickname:string,"
    f"jersey_number:bigint,country:{REF},cards:array<{CARD}>,positions:array<{STINT}>>>"
)

FRAME_SCHEMA = (
    "event_uuid string, visible_area array<double>, "
    "freeze_frame array<struct<teammate:boolean,actor:boolean,keeper:boolean,location:array<double>>>"
)

LANDED_FILES_SCHEMA = (
    "source_path string, feed string, size_bytes bigint, landed_at timestamp"
)

# Feed name -> (table name of the stored form, landing folder, record schema).
FEEDS = {
    "competitions": ("competition_feed", "competitions", COMPETITION_SCHEMA),
    "matches": ("match_feed", "matches", MATCH_SCHEMA),
    "events": ("event_feed", "events", EVENT_SCHEMA),
    "lineups": ("lineup_feed", "lineups", LINEUP_SCHEMA),
    "three-sixty": ("frame_feed", "three-sixty", FRAME_SCHEMA),
}


def with_source_path(schema: str) -> str:
    """A record schema (DDL) plus the `source_path` column of stored feeds."""
    return f"{schema}, source_path string"


def field_names(schema: str) -> list[str]:
    """Top-level column names of a DDL schema, without a session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(schema + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(schema[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def read_stored_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One feed stored as Parquet at `<root>/<table>.parquet`, records plus `source_path`.

    The competitions feed is a single file per landing and may be stored
    without its path; it then gets its landing destination.
    """
    table, folder, _ = FEEDS[feed]
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    if "source_path" not in df.columns:
        df = df.withColumn("source_path", F.lit(f"{folder}/{folder}.json"))
    return df


def read_landed_feed(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """One feed straight from landed JSON files under `<landing_root>/<batch>/<feed>/`.

    Each file holds a JSON array; multi-line mode gives one row per element. A
    file cannot be split, so parallelism comes from the number of files. The file
    each record came from becomes `source_path`, relative to the landing root's
    parent, as `landing/<batch>/<feed>/<file>`.
    """
    _, folder, schema = FEEDS[feed]
    root = landing_root.rstrip("/")
    df = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .json(f"{root}/*/{folder}/")
    )
    full = F.col("_metadata.file_path")
    tail = F.regexp_extract(full, r"([^/]+/[^/]+/[^/]+)$", 1)
    leaf = F.regexp_extract(F.lit(root), r"([^/]+)$", 1)
    return df.select(*field_names(schema), F.concat_ws("/", leaf, tail).alias("source_path"))


@dataclass(frozen=True)
class Feeds:
    """The raw feeds of one landing area, loaded lazily."""

    spark: SparkSession
    root: str
    landed_json: bool = False

    def feed(self, name: str) -> DataFrame:
        if self.landed_json:
            return read_landed_feed(self.spark, self.root, name)
        return read_stored_feed(self.spark, self.root, name)

    @property
    def competitions(self) -> DataFrame:
        return self.feed("competitions")

    @property
    def matches(self) -> DataFrame:
        return self.feed("matches")

    @property
    def events(self) -> DataFrame:
        return self.feed("events")

    @property
    def lineups(self) -> DataFrame:
        return self.feed("lineups")

    @property
    def frames(self) -> DataFrame:
        return self.feed("three-sixty")

    @property
    def landed_files(self) -> DataFrame:
        """The listing of landed files: stored with the feeds, or listed from the landing folder."""
        if self.landed_json:
            from touchline.sources.landing import list_landed_files

            return list_landed_files(self.spark, self.root)
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/landed_files.parquet")


def run_time(ts: dt.datetime | None = None) -> Column:
    """Audit timestamp of one run: a fixed literal when given, else the query start time."""
    if ts is None:
        return F.current_timestamp()
    return F.lit(ts).cast("timestamp")


def with_lineage(
    df: DataFrame,
    source_system: str,
    source_name: str,
    ingested_at: dt.datetime | None = None,
    with_match_id: bool = False,
) -> DataFrame:
    """Append lineage columns and drop `source_path`.

    `_source_system` names the upstream system, `_source_name` the feed,
    `_source_file` the base name of the landed file and `_ingested_at` the run.
    With `with_match_id`, `match_id` comes from the file name, since per-match
    feeds carry their match only there.
    """
    cols = [c for c in df.columns if c != "source_path"]
    extra = [
        F.lit(source_system).alias("_source_system"),
        F.lit(source_name).alias("_source_name"),
        base_name("source_path").alias("_source_file"),
        run_time(ingested_at).alias("_ingested_at"),
    ]
    if with_match_id:
        extra.append(file_match_id("source_path").alias("match_id"))
    return df.select(*cols, *extra)
