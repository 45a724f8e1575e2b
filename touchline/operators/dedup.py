"""Keeping one row per key.

A window `row_number() == 1` keeps whole rows and lets the optimizer prune
columns that later steps never read, so a summary over a few event columns
shuffles only those. Spark inserts a partial group limit before the exchange
(`WindowGroupLimit`), so each input split sends at most one row per key: a
key with a huge number of copies reaches the final window as at most one row
per map task, never as one giant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per `keys` (nulls form their own group): the first row in `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_latest_source(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key from the greatest `source_path` (the latest landing batch).

    Ties on the path fall to the greatest `tiebreak` columns, so reruns keep the
    same copy.
    """
    order = [F.col("source_path").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return keep_first(df, keys, order)


def keep_earliest_source(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key from the least `source_path` (the earliest landing batch)."""
    order = [F.col("source_path").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return keep_first(df, keys, order)
