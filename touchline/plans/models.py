"""Ratings and models: pass influence, Elo team ratings and a win-probability model.

* Pass influence is a damped random walk (PageRank) on each team season's
  completed-pass network. Passes are first counted per (passer, recipient)
  edge with a map-side combine, so a group holds at most players x players
  edges however many passes were made; each group's fixed point is then solved
  exactly with a small linear system.
* Elo ratings are a sequence of updates, but two matches only depend on each
  other through a shared team. So every team replays its own matches, all teams
  at once, against the ratings its opponents had in the round before. Rounds
  repeat until no rating changes; then each match was priced with the right
  ratings of both sides, as in one replay in order. A changed rating moves an
  opponent's by less than 3 % of the change, so this takes a few dozen rounds
  where a team has a thousand matches. A round holds the matches of one team,
  with five numbers each, in one task. Its state is written to one of two
  folders used in turn, so storage stays bounded by two rounds' states.
* The win model is a logistic regression (Spark ML) on possession share,
  shots and xG per team-match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.ordering import with_position
from touchline.plans.gold import is_type
from touchline.plans.insights import team_match_factors
from touchline.plans.silver import silver_events, silver_matches
from touchline.session import fresh_dir
from touchline.sources.feeds import Feeds

DAMPING = 0.85


def pass_edges(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Completed passes per (season_id, team_id, passer, recipient); absent matches dropped."""
    done = events.where(
        is_type("Pass") & F.col("pass_outcome").isNull() & F.col("team_id").isNotNull()
        & F.col("player_id").isNotNull() & F.col("pass_recipient_id").isNotNull()
    )
    with_season = done.join(matches.select("match_id", "season_id"), "match_id")
    return with_season.groupBy(
        "season_id", "team_id", F.col("player_id").alias("src"), F.col("pass_recipient_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _influence(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact damped random-walk scores of one pass network."""
    nodes = np.unique(np.concatenate([pdf["src"].to_numpy(), pdf["dst"].to_numpy()]))
    n = len(nodes)
    pos = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((n, n))
    np.add.at(w, (pdf["src"].map(pos).to_numpy(), pdf["dst"].map(pos).to_numpy()), pdf["w"].to_numpy())
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=~dangling[:, None])
    # s = (1 - d)/n + d * (P^T s + (dangling . s)/n)
    a = np.eye(n) - DAMPING * (p.T + np.outer(np.ones(n), dangling.astype(float)) / n)
    s = np.linalg.solve(a, np.full(n, (1.0 - DAMPING) / n))
    s = s / s.sum()
    return pd.DataFrame(
        {"season_id": pdf["season_id"].iloc[0], "team_id": pdf["team_id"].iloc[0], "player_id": nodes, "score": s}
    )


def pass_influence_rank(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Influence score of each player in the pass network of each team season (scores sum to 1)."""
    return pass_edges(matches, events).groupBy("season_id", "team_id").applyInPandas(
        _influence, "season_id bigint, team_id bigint, player_id bigint, score double"
    )


ELO_START = 1500.0
ELO_K = 20.0


def _match_sides(matches: DataFrame) -> DataFrame:
    """Both sides of every rated match: its place in the order of matches, the team and its result (1, 0.5 or 0).

    A match of a team against itself has one side, a draw.
    """
    rated = matches.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull() & F.col("match_date").isNotNull()
    )
    result = (
        F.when(F.col("home_team_id") == F.col("away_team_id"), 0.5)
        .when(F.col("home_score") > F.col("away_score"), 1.0)
        .when(F.col("home_score") < F.col("away_score"), 0.0)
        .otherwise(0.5)
    )
    order = [F.col(c).asc_nulls_first() for c in ("match_date", "kick_off", "match_id")]
    placed = with_position(
        rated.select("match_date", "kick_off", "match_id", "home_team_id", "away_team_id", result.alias("result")), order, "place"
    )
    home = F.struct(F.col("home_team_id").alias("team_id"), F.col("result"))
    away = F.struct(F.col("away_team_id").alias("team_id"), (1.0 - F.col("result")).alias("result"))
    return placed.select("place", F.inline(F.array_distinct(F.array(home, away))))


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """One team's ratings before and after each of its matches, given those of its opponents."""
    pdf = pdf.sort_values("place")
    ratings = [ELO_START]
    for result, opponent in zip(pdf["result"].tolist(), pdf["opponent"].tolist()):
        expected = 1.0 / (1.0 + 10.0 ** ((opponent - ratings[-1]) / 400.0))
        ratings.append(ratings[-1] + ELO_K * (result - expected))
    return pdf.assign(before=ratings[:-1], after=ratings[1:])


def _elo_round(sides: DataFrame) -> DataFrame:
    """Replay every team against the `opponent` ratings; they become `assumed`, and `opponent` those that came out."""
    replayed = sides.select("place", "team_id", "result", "opponent").groupBy("team_id").applyInPandas(
        _replay, "place int, team_id bigint, result double, opponent double, before double, after double"
    )
    match = Window.partitionBy("place").orderBy("team_id")
    other = F.coalesce(F.lag("before").over(match), F.lead("before").over(match), F.col("before"))
    return replayed.withColumnRenamed("opponent", "assumed").withColumn("opponent", other).drop("before")


def team_elo(matches: DataFrame) -> DataFrame:
    """Elo rating of every team after its last rated match, matches rated and peak rating."""
    spark = matches.sparkSession
    base = fresh_dir(spark, "elo")

    def stash(df: DataFrame, turn: int) -> DataFrame:
        path = f"{base}/state-{turn % 2}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    turn = 0
    state = stash(_match_sides(matches).withColumn("opponent", F.lit(ELO_START)), turn)
    moved = True
    while moved:
        turn += 1
        state = stash(_elo_round(state), turn)
        moved = not state.where("opponent != assumed").isEmpty()
    return state.groupBy("team_id").agg(
        F.max_by("after", "place").alias("rating"), F.count(F.lit(1)).alias("matches"), F.max("after").alias("peak")
    )


def win_model_rows(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Team-match rows with features and label for the win model."""
    from pyspark.ml.feature import VectorAssembler

    rows = team_match_factors(matches, events).where(F.col("possession_share").isNotNull())
    features = VectorAssembler(inputCols=["possession_share", "shots", "xg"], outputCol="features")
    return features.transform(rows).withColumn("label", F.col("win").cast("double"))


def fit_win_model(rows: DataFrame):
    """Logistic regression of winning on possession share, shots and xG."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(maxIter=100, regParam=0.01).fit(rows)


def score_win_model(model, rows: DataFrame) -> DataFrame:
    """Win probability of each row under `model`."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).select(
        "match_id", "team_id", "possession_share", "shots", "xg", "win",
        F.get(vector_to_array("probability"), 1).alias("win_probability"),
    )


def outcome_model(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Win probability of each team-match from possession share, shots and xG (logistic regression).

    Rows are the team-match factors of matches with both scores and events;
    the model is fit on all of them and scores every row.
    """
    rows = win_model_rows(matches, events)
    return score_win_model(fit_win_model(rows), rows)


# Jobs over a feeds root: (spark, root) -> DataFrame.


def pass_influence_rank_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Pass influence per player, team and season."""
    feeds = Feeds(spark, root)
    return pass_influence_rank(silver_matches(feeds.matches), silver_events(feeds.events))


def team_elo_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Elo ratings over all rated matches in date order."""
    return team_elo(silver_matches(Feeds(spark, root).matches))


def outcome_model_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Win probabilities of every team-match."""
    feeds = Feeds(spark, root)
    return outcome_model(silver_matches(feeds.matches), silver_events(feeds.events))
