"""Splitting rows into valid and rejected, with every reason that applies.

Reasons are an array built from `when` expressions, so a row can carry several
and the check runs in one pass.

Duplicates are decided without gathering a key's copies in one place: the
winning copy of each key is found by an aggregate (`max` of the ordering
struct), which combines map-side, and joined back to the rows; a key with a
huge number of copies is a skewed join key that adaptive execution splits.
Rows with a null key never take part. The rows are numbered once and stored, so
both sides of the join see the same numbers and the source is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import stage


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add `reasons`: the names of the rules whose condition is true, in rule order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return df.withColumn("reasons", F.array_compact(F.array(*flags)))


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], present: Column, order: Sequence[str]
) -> DataFrame:
    """Add boolean `_duplicate`: true for rows with a present key that are not the kept copy.

    The kept copy has the greatest `order` columns (nulls lowest); exact ties
    fall to the greatest row id, so exactly one copy per key is kept.
    """
    tagged = stage(df.withColumn("_uid", F.monotonically_increasing_id()), "numbered")
    rank = F.struct(*[F.col(c) for c in order], F.col("_uid"))
    keyed = tagged.where(present).withColumn("_rank_key", rank)
    winners = keyed.groupBy(*keys).agg(F.max("_rank_key").alias("_best"))
    marked = keyed.join(winners, list(keys)).withColumn(
        "_duplicate", F.col("_rank_key") != F.col("_best")
    ).drop("_rank_key", "_best")
    rest = tagged.where(~F.coalesce(present, F.lit(False))).withColumn("_duplicate", F.lit(False))
    return marked.unionByName(rest).drop("_uid")


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) by whether `reasons` is empty; together they are the input."""
    empty = F.size("reasons") == 0
    return df.where(empty).drop("reasons"), df.where(~empty)
