"""The player dimension: one row per player id, whatever spellings the feeds use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.checks import published
from touchline.plans.silver import silver_events, silver_lineups
from touchline.sources.feeds import Feeds
from touchline.sources.tables import stage


def silver_players(lineups: DataFrame, events: DataFrame) -> DataFrame:
    """One row per player id of the cleaned lineups and events.

    The name is the most frequent one of the lineups, or of the events for
    players whom no lineup names; the country comes from the lineups. Among
    equally frequent values the least by code point counts.
    """
    keys = ["player_id", "match_id", "team_id", "player_name"]
    rows = lineups.select(*keys, "country_name", F.lit(True).alias("listed")).unionByName(
        events.where("player_id IS NOT NULL").select(*keys, F.lit(None).cast("string").alias("country_name"), F.lit(False).alias("listed"))
    )
    seen = stage(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")), "appearances")

    def most_frequent(column: str, source: Column) -> DataFrame:
        """(player_id, column): the value with the most rows, lineups before events."""
        counts = seen.where(F.col(column).isNotNull() & source).groupBy("player_id", "listed", column).agg(F.sum("n").alias("n"))
        return counts.groupBy("player_id").agg(F.min(F.struct(~F.col("listed"), -F.col("n"), column))[column].alias(column))

    listed = F.col("listed")
    figures = seen.groupBy("player_id").agg(
        F.count_distinct(F.when(listed, F.col("match_id"))).alias("matches_listed"),
        F.count_distinct(F.when(~listed, F.col("match_id"))).alias("matches_active"),
        F.count_distinct("team_id").alias("teams"),
    )
    return (
        figures.join(most_frequent("player_name", F.lit(True)), "player_id", "left")
        .join(most_frequent("country_name", listed), "player_id", "left")
        .select("player_id", "player_name", "country_name", "matches_listed", "matches_active", "teams")
    )


def silver_players_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write, check and return the player dimension."""
    feeds = Feeds(spark, root)
    return published(silver_players(silver_lineups(feeds.lineups), silver_events(feeds.events)), "silver_players")
