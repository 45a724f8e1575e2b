"""Training tables for match prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.gold import in_play, is_type, xg_sum
from touchline.plans.silver import silver_events, silver_matches
from touchline.sources.feeds import Feeds


def side_results(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Two rows per dated match, one for each side: its points and the expected goals of both.

    Points are null without both scores, expected goals without an event in
    play. Matches need a date and two different teams.
    """
    of_team = events.where(in_play()).groupBy("match_id", "team_id").agg(xg_sum(is_type("Shot")).alias("xg"))
    of_match = of_team.groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("team_id").isNotNull(), F.struct("team_id", "xg")))).alias("xg")
    )

    def row(own: str, other: str) -> Column:
        ours, theirs = F.col(f"{own}_score"), F.col(f"{other}_score")
        points = F.when(ours > theirs, 3).when(ours == theirs, 1).when(ours < theirs, 0)

        def xg(side: str) -> Column:
            created = F.coalesce(F.try_element_at("xg", F.col(f"{side}_team_id")), F.lit(0.0))
            return F.when(F.col("xg").isNotNull(), created)

        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_id"), F.lit(own == "home").alias("is_home"),
            points.alias("won"), xg(own).alias("created"), xg(other).alias("allowed"),
        )

    dated = matches.where("match_date IS NOT NULL AND home_team_id <> away_team_id")
    return dated.join(of_match, "match_id", "left").select("match_id", "match_date", F.inline(F.array(row("home", "away"), row("away", "home"))))


def match_features(matches: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """What each side of a match had shown in the `days` days before it, and the points it then won.

    The figures come from earlier dates alone, so they could have been known at
    kick-off and later matches never change a row. `label` holds the points.
    """
    day = F.unix_date("match_date")
    earlier = Window.partitionBy("team_id").orderBy(day).rangeBetween(-days, -1)
    return side_results(matches, events).select(
        "match_id", "team_id", "opponent_id", "is_home", "match_date",
        F.count(F.lit(1)).over(earlier).alias("earlier"),
        (day - F.max(day).over(earlier)).alias("rest_days"),
        F.avg("won").over(earlier).alias("points"),
        F.avg("created").over(earlier).alias("xg_for"),
        F.avg("allowed").over(earlier).alias("xg_against"),
        F.col("won").alias("label"),
    )


def match_features_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Features and label of both sides of every match."""
    feeds = Feeds(spark, root)
    return match_features(silver_matches(feeds.matches), silver_events(feeds.events))
