"""Landing whole releases: the listings say which files there are, and each of them is copied.

A release of the remote source holds `competitions.json`, which lists the
competition seasons; the match list of each season, `matches/<C>/<S>.json`; and
`events/<M>.json` and `lineups/<M>.json` for each match listed. The source comes as
rows (path, content), one for each file that it serves, so that listings and
copies read the same bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_dir
from touchline.sources.files import put_file, storage
from touchline.sources.landing import MissingRequiredFiles


def _listed(content: Column, *fields: str) -> Column:
    """Whole numbers under `fields` of each record of a JSON array; text that isn't an array has no records."""
    whole = F.json_array_length(content).isNotNull()
    records = F.from_json(F.when(whole, content), "array<string>")
    return F.transform(records, lambda r: F.struct(*[F.get_json_object(r, f"$.{f}").try_cast("bigint").alias(f) for f in fields]))


def _files(feed: str, source: Column, name: Column) -> Column:
    return F.struct(F.lit(feed).alias("feed"), F.concat_ws("/", "release", source).alias("source"), F.concat_ws("/", "release", F.lit(feed), name).alias("destination"))


def release_files(source: DataFrame) -> DataFrame:
    """Rows (feed, source, destination), one for each file that the listings of each release call for.

    Null ids and listings that are missing or aren't a JSON array call for nothing.
    """
    known = source.select(F.split_part("path", F.lit("/"), F.lit(1)).alias("release"), F.col("path").alias("source"), "content")
    competitions = known.select("release").distinct().select("release", F.inline(F.array(_files("competitions", F.lit("competitions.json"), F.lit("competitions.json")))))
    seasons = (
        known.join(competitions.select("source"), "source", "left_semi")
        .select("release", F.inline(_listed(F.col("content"), "competition_id", "season_id")))
        .dropna()
        .distinct()
    )
    season = [F.col("competition_id"), F.col("season_id")]
    matches = seasons.select(
        "release", F.inline(F.array(_files("matches", F.format_string("matches/%d/%d.json", *season), F.format_string("matches_%d_%d.json", *season))))
    )
    listed = known.join(matches.select("source"), "source", "left_semi").select("release", F.inline(_listed(F.col("content"), "match_id"))).dropna().distinct()
    name = F.format_string("%d.json", "match_id")
    per_match = listed.select("release", F.inline(F.array(*[_files(feed, F.concat(F.lit(f"{feed}/"), name), name) for feed in ("events", "lineups")])))
    return competitions.unionByName(matches).unionByName(per_match).drop("release")


def land_releases(source: DataFrame, landing_root: str, parallelism: int = 64) -> DataFrame:
    """Copy every file of every release to landing storage; one row for each file called for.

    `source` has the columns path and content. The report has the columns of
    `release_files`, status (`copied`, or `missing` if the source lacks the file),
    and the size and SHA-256 of the landed bytes. It is written next to the
    landed files, so that reading it copies nothing again. At most `parallelism`
    files are written at once. A rerun replaces each file by the same bytes.
    """
    storage(landing_root)  # fail before any work if it can't be written to

    @F.udf("size_bytes long, sha256 string")
    def landed(destination, content):
        if content is None:
            return None
        files, root = storage(landing_root)
        return put_file(files, f"{root.rstrip('/')}/{destination}", [content.encode()])

    files = release_files(source).join(source.select(F.col("path").alias("source"), "content"), "source", "left")
    report = files.repartition(parallelism, "source").select(
        "feed", "source", "destination", landed.asNondeterministic()("destination", "content").alias("landed")
    )
    path = f"{landing_root.rstrip('/')}/_report"
    report.write.mode("overwrite").parquet(path)
    status = F.when(F.col("landed").isNull(), "missing").otherwise("copied").alias("status")
    return source.sparkSession.read.schema(report.schema).parquet(path).select("feed", "source", "destination", status, "landed.*")


def require_landed(report: DataFrame) -> DataFrame:
    """The report of a landing run; raises `MissingRequiredFiles` if the source lacked a file."""
    missing = report.where(F.col("status") != "copied")
    n = missing.count()
    if n:
        raise MissingRequiredFiles(f"{n} files missing, e.g. {[r['source'] for r in missing.orderBy('source').limit(5).collect()]}")
    return report


def season_landing_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land every release of the source files under `root` in a new folder; the report, missing files included."""
    return land_releases(spark.read.parquet(f"{root.rstrip('/')}/source_files.parquet"), fresh_dir(spark, "landing"))
