"""Benchmark decontamination: find benchmark passages inside training documents.

A passage counts when ten consecutive words of a benchmark item (or the whole
of a shorter item) occur in a document, letter case A-Z and punctuation aside.
The distinct benchmark windows go to every task as a small membership table;
each document is scanned once in its own task, and only windows that pass the
table are compared word for word with the benchmark. No document text is
shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import let, stored, table

WINDOW = 10
#: Windows up to which the benchmark side of the exact comparison is broadcast.
BROADCAST_WINDOWS = 500_000
#: Bytes of the membership table; with very many windows it only lets more candidates through.
MAX_TABLE_BYTES = 1 << 24


def plain_words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; all non-ASCII characters count as letters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (item_id, size, passage), one for each distinct window of each item."""
    words = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    return (
        words.select("item_id", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
        .select("item_id", "size", F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ").alias("passage"))
        .distinct()
    )


def _slots(passage_words: Column, size: int) -> list[Column]:
    h = F.xxhash64(passage_words)
    return [F.pmod(h, F.lit(size)).cast("int"), F.pmod(F.shiftright(h, 32), F.lit(size)).cast("int")]


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and a struct column `contamination`.

    `docs` needs a string column `text`, `benchmark` the columns `item_id` and
    `text`. `contamination` holds n_words, n_hit (document words inside any
    benchmark window) and items (ids of the items found, as sorted strings).
    Null and empty texts have no words and no hits; items without words or
    without an id match nothing; repeated rows each get their own equal result.
    A column of `docs` already named `contamination` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "contamination"]
    windows = stored(benchmark_windows(benchmark.where("item_id IS NOT NULL"), window), "benchmark-windows")
    n, sizes = windows.count(), [r[0] for r in windows.select("size").distinct().orderBy("size").collect()]
    slots = min(MAX_TABLE_BYTES, max(1 << 10, 1 << (64 * max(n, 1) - 1).bit_length()))
    used = windows.select(F.explode(F.array(*_slots(F.split("passage", " "), slots))).alias("slot")).distinct()
    marks = bytearray(slots)
    for r in used.toLocalIterator():
        marks[r[0]] = 1
    present, one = F.lit(marks), F.lit(bytearray(b"\x01"))

    def known(passage: Column) -> Column:
        first, second = _slots(passage, slots)
        return (F.substring(present, first + 1, F.lit(1)) == one) & (F.substring(present, second + 1, F.lit(1)) == one)

    none = F.array().cast("array<struct<at:int,size:int,passage:string>>")

    def of_size(words: Column, size: int) -> Column:
        def passage(i: Column) -> Column:
            return F.slice(words, i + 1, F.lit(size))

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - size), lambda i: known(passage(i)))
        hits = F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), F.array_join(passage(i), " ").alias("passage")))
        return F.when(F.size(words) >= size, hits).otherwise(none)

    def candidates(words: Column) -> Column:
        found = F.concat(*[of_size(words, size) for size in sizes]) if sizes else none
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    scanned = stored(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), let(plain_words(F.col("text")), candidates).alias("scan")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "contamination",
    )
    known_windows = windows.select("item_id", "passage")
    if n <= BROADCAST_WINDOWS:
        known_windows = F.broadcast(known_windows)
    hits = (
        scanned.where(F.size("scan.found") > 0)
        .select("row", F.explode("scan.found").alias("hit"))
        .select("row", "hit.at", "hit.size", "hit.passage")
        .join(known_windows, "passage")
        .groupBy("row")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1))))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    return scanned.join(hits, "row", "left").select(
        "doc.*",
        F.struct(
            F.col("scan.n_words").alias("n_words"),
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ).alias("contamination"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document under `root`."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"), ["doc_id"])
    c = F.col("contamination")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        (c["n_hit"] > 0).alias("contaminated"),
    )
