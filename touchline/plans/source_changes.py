"""What changes at the source: revised deliveries, and the fields and types of its JSON files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import batch_of, file_match_id
from touchline.sources.feeds import Feeds


def delivery_changes(event_records: DataFrame) -> DataFrame:
    """Events that a redelivered match file added, removed or changed, against the delivery before.

    A delivery is a match file in a landing batch. Exact copies within one don't
    matter; an id with several different rows changes when the set of its rows
    does. `changed_fields` names the fields whose values differ. Only matches
    that landed more than once are shuffled.
    """
    fields = sorted(c for c in event_records.columns if c != "source_path")
    rows = event_records.where(F.col("id").isNotNull()).select(
        file_match_id("source_path").alias("match_id"), batch_of("source_path").alias("batch"), F.struct(*fields).alias("row")
    ).where("match_id IS NOT NULL")
    by_batch = Window.partitionBy("match_id").orderBy("batch")
    deliveries = (
        rows.select("match_id", "batch").distinct()
        .select("match_id", "batch", F.lag("batch").over(by_batch).alias("previous"), F.lead("batch").over(by_batch).alias("next"))
        .where("previous IS NOT NULL OR next IS NOT NULL")
    )
    contents = (
        rows.join(deliveries, ["match_id", "batch"])
        .groupBy("match_id", "batch", "previous", "next", F.col("row.id").alias("event_id"))
        .agg(F.sort_array(F.collect_set("row")).alias("rows"))
    )
    nothing = F.lit(None)
    compared = F.array(
        F.struct(F.col("batch").alias("to"), F.col("previous").alias("from"), F.col("rows").alias("new"), nothing.alias("old")),
        F.struct(F.col("next").alias("to"), F.col("batch").alias("from"), nothing.alias("new"), F.col("rows").alias("old")),
    )
    pairs = (
        contents.select("match_id", "event_id", F.inline(compared))
        .where("to IS NOT NULL AND from IS NOT NULL")
        .groupBy("match_id", F.col("to").alias("batch"), F.col("from").alias("previous_batch"), "event_id")
        .agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    )

    def values(rows: str, field: str) -> Column:
        return F.sort_array(F.array_distinct(F.transform(rows, lambda r: r[field])))

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    differing = F.array_compact(F.array(*[F.when(~values("old", f).eqNullSafe(values("new", f)), F.lit(f)) for f in fields]))
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        "match_id", "batch", "previous_batch", "event_id", "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def field_types(content: str | None) -> Counter:
    """How often each (field, type) occurs in a JSON array of objects; empty for any other text.

    So is a text nested deeper than Python's parser goes, which is hundreds of levels. Nested names are joined by dots, and `[]` stands for the elements of a list.
    """
    try:
        # whole numbers need no value, and may be too long to have one
        records = json.loads(content or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return Counter()
    found: Counter = Counter()
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return found
    waiting = [("", record) for record in records]
    while waiting:
        name, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{name}.{k}" if name else k, v) for k, v in value.items()]
        else:
            inner = [(f"{name}[]", v) for v in value]
        found.update((field, JSON_TYPES[type(v)]) for field, v in inner)
        waiting += [(field, v) for field, v in inner if isinstance(v, (dict, list))]
    return found


def source_schema(files: DataFrame) -> DataFrame:
    """Fields of the source's JSON files by release and feed, with the types that they take.

    `files` has path (`<release>/<feed>/...` or `<release>/competitions.json`)
    and content. Files that aren't a complete array of objects are left out.
    Each file is counted where it is read; only the counts are shuffled.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path, field, kind, n) for (field, kind), n in field_types(content).items()]
                yield pd.DataFrame(rows, columns=["path", "field", "type", "n"])

    counts = files.select("path", "content").mapInPandas(profile, "path string, field string, type string, n long")
    second = F.get(F.split("path", "/"), 1)
    return counts.groupBy(
        F.get(F.split("path", "/"), 0).alias("release"), F.when(second == "competitions.json", "competitions").otherwise(second).alias("feed"), "field", "type"
    ).agg(F.sum("n").alias("value_count"), F.count_distinct("path").alias("file_count"))


def delivery_changes_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """What every redelivered event file changed."""
    return delivery_changes(Feeds(spark, root).events)


def source_schema_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types of the source files stored under `root`."""
    return source_schema(spark.read.parquet(f"{root.rstrip('/')}/source_files.parquet"))
