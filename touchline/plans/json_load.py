"""Load landed JSON event files, setting broken files and unreadable records aside with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.operators.quarantine import with_reasons
from touchline.sources.feeds import EVENT_SCHEMA
from touchline.sources.tables import default_store

#: Fields of an event that must be whole numbers where they have a value, in quotes or not.
WHOLE_NUMBERS = ("index", "period", "minute", "second", "possession")


def _is_array_of_objects(text: Column) -> Column:
    """Whether a text is one complete JSON array that holds objects only.

    The parser ignores what follows a value. Inside two different brackets,
    nothing can follow unnoticed in both.
    """
    inside_object = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    inside_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.try_variant_get(inside_object, "$.a", "array<variant>")
    objects = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    return F.coalesce(inside_array.isNotNull() & objects, F.lit(False))


def event_file_records(files: DataFrame) -> DataFrame:
    """Every record of the event files among `files` (path, content), with `reasons` and `bad_fields`.

    A broken file is one row without a record. Records keep their JSON text in
    `json`; an empty list of reasons means that the record is good.
    """
    number = F.regexp_extract("path", r"/events/([0-9]+)\.json$", 1)
    texts = files.where(number != "").select("path", number.try_cast("bigint").alias("match_id"), "content", _is_array_of_objects(F.col("content")).alias("whole"))
    records = texts.select(
        "path", "match_id", "whole", F.posexplode_outer(F.when(F.col("whole"), F.from_json("content", "array<string>"))).alias("record", "json")
    ).where("NOT whole OR record IS NOT NULL")
    values = records.withColumn("v", F.from_json("json", ", ".join(f"`{c}` string" for c in ("id", *WHOLE_NUMBERS))))
    bad = [F.when(~F.col("v")[c].rlike(r"^-?[0-9]+\z"), F.lit(c)) for c in WHOLE_NUMBERS]
    checked = values.withColumn("bad_fields", F.array_compact(F.array(*bad)))
    return with_reasons(checked, [
        ("corrupt_file", ~F.col("whole")),
        ("null_event_id", F.col("whole") & F.col("v.id").isNull()),
        ("bad_value", F.size("bad_fields") > 0),
    ]).select("path", "match_id", "record", F.col("v.id").alias("event_id"), "reasons", "bad_fields", "json")


def typed_events(records: DataFrame) -> DataFrame:
    """The events of good `records` under the feed's schema; other unreadable values are null."""
    schema = StructType.fromDDL(EVENT_SCHEMA)
    as_text = StructType([StructField(f.name, StringType()) if f.name in WHOLE_NUMBERS else f for f in schema])
    parsed = records.select(F.col("path").alias("source_path"), "match_id", F.from_json("json", as_text).alias("e"))
    return parsed.select("match_id", "e.*", "source_path").withColumns({f.name: F.col(f.name).try_cast(f.dataType) for f in schema if f.name in WHOLE_NUMBERS})


def json_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw events and the quarantine table of the source files under `root`; returns the latter."""
    store = default_store(spark)
    records = event_file_records(spark.read.parquet(f"{root}/source_files.parquet"))
    store.write(typed_events(records.where("size(reasons) = 0")), "bronze_events")
    store.write(records.where("size(reasons) > 0").drop("json"), "quarantine_event_files")
    return store.read("quarantine_event_files")
