"""Attacking play: value of pitch zones, possessions, running scores and deserved points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.gold import in_play, is_goal, is_type
from touchline.plans.silver import silver_events, silver_matches
from touchline.sources.feeds import Feeds
from touchline.sources.tables import TableStore, default_store, stage

PITCH = (120.0, 80.0)
GRID = (12, 8)


def cell(x: str, y: str) -> Column:
    """Number of the pitch cell of a point; points beyond an edge belong to the cell at it."""
    column, row = (
        F.least(F.greatest(F.floor(F.col(v) * n / size), F.lit(0)), F.lit(n - 1)).cast("int") for v, size, n in zip((x, y), PITCH, GRID)
    )
    return column * GRID[1] + row


def cell_actions(events: DataFrame) -> DataFrame:
    """Shots and passes counted by player and cell: (player_id, cell, end_cell, goal, n).

    `end_cell` is null unless the pass was complete.
    """
    complete = is_type("Pass") & F.col("pass_outcome").isNull() & F.col("pass_end_x").isNotNull() & F.col("pass_end_y").isNotNull()
    actions = events.where(in_play() & F.col("event_type_name").isin("Shot", "Pass") & F.col("location_x").isNotNull() & F.col("location_y").isNotNull())
    return actions.groupBy(
        "player_id", cell("location_x", "location_y").alias("cell"), F.when(complete, cell("pass_end_x", "pass_end_y")).alias("end_cell"), is_goal().alias("goal")
    ).agg(F.count(F.lit(1)).alias("n"))


def cell_values(actions: DataFrame) -> np.ndarray:
    """For each cell, the chance that play there ends in a goal: by a shot, or by a pass to a cell from which it does.

    Cells from which no goal can be reached have the value 0. The others follow
    from linear equations over counts of the cells, which are all that leaves
    the cluster.
    """
    size = GRID[0] * GRID[1]
    total, goals, moves = np.zeros(size), np.zeros(size), np.zeros((size, size))
    for r in actions.groupBy("cell", "end_cell", "goal").agg(F.sum("n").alias("n")).collect():
        total[r["cell"]] += r["n"]
        if r["goal"]:
            goals[r["cell"]] += r["n"]
        if r["end_cell"] is not None:
            moves[r["cell"], r["end_cell"]] += r["n"]
    played = np.maximum(total, 1)
    goals, moves = goals / played, moves / played[:, None]
    scoring = goals > 0
    for _ in range(size):
        scoring |= moves[:, scoring].any(axis=1)
    values = np.zeros(size)
    values[scoring] = np.linalg.solve(np.eye(scoring.sum()) - moves[np.ix_(scoring, scoring)], goals[scoring])
    return values


def expected_threat(events: DataFrame, store: TableStore) -> DataFrame:
    """Complete passes of each player, and by how much they raised the value of the ball's cell.

    Writes the table `pitch_values` (cell_x, cell_y, value).
    """
    actions = stage(cell_actions(events), "cell-actions")
    values = cell_values(actions).tolist()
    rows = [(i // GRID[1], i % GRID[1], v) for i, v in enumerate(values)]
    store.write(events.sparkSession.createDataFrame(rows, "cell_x int, cell_y int, value double"), "pitch_values")
    value = F.lit(values)
    gain = (F.get(value, F.col("end_cell")) - F.get(value, F.col("cell"))) * F.col("n")
    passes = actions.where("player_id IS NOT NULL AND end_cell IS NOT NULL")
    return passes.groupBy("player_id").agg(F.sum("n").alias("passes"), F.round(F.sum(gain), 3).alias("threat"))


def xg_chain(events: DataFrame) -> DataFrame:
    """Per player and team: possessions taken part in, and the expected goals they led to.

    A possession counts once for each player with an event in it. `xg_buildup`
    leaves out possessions in which the player took a shot.
    """
    own = events.where(in_play() & (F.col("team_id") == F.col("possession_team_id")) & F.col("possession").isNotNull())
    shot = is_type("Shot")
    possessions = own.groupBy("match_id", "possession", "team_id").agg(
        F.collect_set("player_id").alias("players"),
        F.collect_set(F.when(shot, F.col("player_id"))).alias("shooters"),
        F.count_if(shot).alias("shots"),
        F.sum(F.when(shot, F.coalesce("shot_xg", F.lit(0.0))).otherwise(0.0)).alias("xg"),
    )
    return (
        possessions.select("team_id", "shooters", "shots", "xg", F.explode("players").alias("player_id"))
        .groupBy("player_id", "team_id")
        .agg(
            F.count(F.lit(1)).alias("possessions"),
            F.count_if(F.col("shots") > 0).alias("shot_possessions"),
            F.sum("xg").alias("xg_chain"),
            F.sum(F.when(F.array_contains("shooters", F.col("player_id")), 0.0).otherwise(F.col("xg"))).alias("xg_buildup"),
        )
    )


def game_state(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team and state (leading, level, trailing): minutes, and its own passes, shots and expected goals.

    A goal counts in the state that it changed. Time runs from each event to the
    next of the same period, in the state after the event.
    """
    sides = matches.where("home_team_id <> away_team_id").select("match_id", "home_team_id", "away_team_id")
    home = F.col("team_id") == F.col("home_team_id")
    played = events.where(in_play()).join(sides, "match_id").where(home | (F.col("team_id") == F.col("away_team_id")))
    goal = F.when(is_goal() | is_type("Own Goal For"), F.when(home, 1).otherwise(-1)).otherwise(0)
    order = Window.partitionBy("match_id").orderBy("period", "event_index", "event_id")
    clock = F.col("minute") * 60 + F.col("second")
    to_next = F.when(F.lead("period").over(order) == F.col("period"), F.greatest(F.lead(clock).over(order) - clock, F.lit(0)))
    running = played.select(
        "team_id", "home_team_id", "away_team_id", goal.alias("goal"), F.sum(goal).over(order).alias("after"), F.coalesce(to_next, F.lit(0)).alias("seconds"),
        is_type("Pass").cast("int").alias("passes"), is_type("Shot").cast("int").alias("shots"),
        F.when(is_type("Shot"), F.coalesce("shot_xg", F.lit(0.0))).otherwise(0.0).alias("xg"),
    )

    def view(side: str, sign: int, lead: Column, after: bool) -> Column:
        """What an event adds to one side in the state before or after it."""
        own = F.col("team_id") == F.col(f"{side}_team_id")
        state = F.when(sign * lead > 0, "leading").when(sign * lead < 0, "trailing").otherwise("level")
        figures = [F.when(own & F.lit(not after), F.col(c)).otherwise(0).alias(c) for c in ("passes", "shots", "xg")]
        return F.struct(F.col(f"{side}_team_id").alias("team"), state.alias("state"), (F.col("seconds") * int(after)).alias("seconds"), *figures)

    views = [
        view(side, sign, lead, after)
        for side, sign in (("home", 1), ("away", -1))
        for lead, after in ((F.col("after"), True), (F.col("after") - F.col("goal"), False))
    ]
    return (
        running.select(F.inline(F.array(*views)))
        .groupBy(F.col("team").alias("team_id"), "state")
        .agg((F.sum("seconds") / 60).alias("minutes"), F.sum("passes").alias("passes"), F.sum("shots").alias("shots"), F.sum("xg").alias("xg"))
    )


def goal_distribution(chances: Column) -> Column:
    """Probabilities of 0, 1, 2, ... goals from independent shots with the given chances."""
    none = F.array(F.lit(0.0))
    return F.aggregate(
        chances,
        F.array(F.lit(1.0)),
        lambda goals, p: F.zip_with(F.concat(goals, none), F.concat(none, goals), lambda missed, scored: missed * (1 - p) + scored * p),
    )


def expected_points(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per competition season and team: matches, points won, and the points that the shots deserved.

    Every shot scores on its own with its expected goals as the chance, which
    gives the exact chances of a win and a draw. Matches need both scores and
    teams, and an event in play.
    """
    chance = F.least(F.greatest(F.coalesce("shot_xg", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    shots = events.where(in_play()).groupBy("match_id", "team_id").agg(F.sort_array(F.collect_list(F.when(is_type("Shot"), chance))).alias("chances"))
    complete = matches.dropna(subset=["home_score", "away_score", "home_team_id", "away_team_id"])
    keys = ["competition_id", "season_id", "home_team_id", "away_team_id", "home_score", "away_score"]

    def of(side: str) -> Column:
        chances = F.first(F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col("chances")), ignorenulls=True)
        return goal_distribution(F.coalesce(chances, F.array().cast("array<double>"))).alias(side)

    def more(first: str, second: str) -> Column:
        """Chance that one side scores more than the other."""
        fewer = F.transform(first, lambda p, i: p * F.aggregate(F.slice(second, F.lit(1), i), F.lit(0.0), lambda a, b: a + b))
        return F.aggregate(fewer, F.lit(0.0), lambda a, b: a + b)

    chances = (
        shots.join(complete.select("match_id", *keys), "match_id")
        .groupBy("match_id", *keys)
        .agg(of("home"), of("away"))
        .select(*keys, more("home", "away").alias("home_wins"), more("away", "home").alias("away_wins"))
        .withColumn("draw", 1 - F.col("home_wins") - F.col("away_wins"))
    )

    def row(side: str, other: str) -> Column:
        ours, theirs = F.col(f"{side}_score"), F.col(f"{other}_score")
        points = F.when(ours > theirs, 3).when(ours == theirs, 1).otherwise(0)
        return F.struct(F.col(f"{side}_team_id").alias("team_id"), points.alias("points"), (3 * F.col(f"{side}_wins") + F.col("draw")).alias("deserved"))

    return (
        chances.select("competition_id", "season_id", F.inline(F.array(row("home", "away"), row("away", "home"))))
        .groupBy("competition_id", "season_id", "team_id")
        .agg(F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"), F.sum("deserved").alias("expected_points"))
    )


def opponents_bypassed(events: DataFrame, frames: DataFrame) -> DataFrame:
    """Complete passes with a freeze frame, by passer and receiver, and the opponents they took out of play.

    A pass bypasses the opponents who stand between its start and its end along
    the pitch, keepers included. Of several frames of one pass, that with most
    opponents bypassed counts.
    """
    passes = events.where(is_type("Pass") & F.col("pass_outcome").isNull() & F.col("location_x").isNotNull() & F.col("pass_end_x").isNotNull())
    opponents = F.transform(F.filter("freeze_frame", lambda p: ~p["teammate"]), lambda p: F.get(p["location"], 0))
    standing = frames.select(F.col("event_uuid").alias("event_id"), opponents.alias("opponents"))
    between = F.filter("opponents", lambda x: (x > F.col("location_x")) & (x < F.col("pass_end_x")))
    bypassed = (
        passes.select("event_id", "player_id", "pass_recipient_id", "location_x", "pass_end_x")
        .join(standing, "event_id")
        .groupBy("event_id", "player_id", "pass_recipient_id")
        .agg(F.max(F.coalesce(F.size(between), F.lit(0))).alias("n"))
    )
    none = F.lit(0)
    roles = F.array(
        F.struct(F.col("player_id").alias("player"), F.lit(1).alias("made"), F.col("n").alias("by_made"), none.alias("received"), none.alias("by_received")),
        F.struct(F.col("pass_recipient_id").alias("player"), none.alias("made"), none.alias("by_made"), F.lit(1).alias("received"), F.col("n").alias("by_received")),
    )
    return (
        bypassed.select(F.inline(roles))
        .where("player IS NOT NULL")
        .groupBy(F.col("player").alias("player_id"))
        .agg(
            F.sum("made").alias("passes"), F.sum("by_made").alias("bypassed"),
            F.sum("received").alias("receptions"), F.sum("by_received").alias("bypassed_receiving"),
        )
    )


# Jobs over a feeds root: (spark, root) -> DataFrame.


def expected_threat_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Passes and threat of every player; the values of the pitch cells are written too."""
    return expected_threat(silver_events(Feeds(spark, root).events), default_store(spark))


def xg_chain_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Expected goals of the possessions that each player took part in."""
    return xg_chain(silver_events(Feeds(spark, root).events))


def game_state_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Play of every team by the running score."""
    feeds = Feeds(spark, root)
    return game_state(silver_matches(feeds.matches), silver_events(feeds.events))


def expected_points_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Points won and deserved, per competition season and team."""
    feeds = Feeds(spark, root)
    return expected_points(silver_matches(feeds.matches), silver_events(feeds.events))


def opponents_bypassed_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Opponents taken out of play by the passes of every player."""
    feeds = Feeds(spark, root)
    return opponents_bypassed(silver_events(feeds.events), feeds.frames)
