"""Analytical questions over the cleaned tables: chances, conversion, minutes,
possession, zones, form, head-to-head records, timing and calibration.

Everything is grouped aggregation, joins on match or team keys, and windows
partitioned by a bounded group (a team's matches, a team's shots in one
match, a season's teams); no window spans the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import clock_seconds, safe_ratio
from touchline.plans.gold import in_play, is_goal, is_type, team_results, xg_sum
from touchline.plans.silver import (
    SILVER_EVENTS_SQL,
    SILVER_LINEUPS_SQL,
    SILVER_MATCHES_SQL,
    silver_events,
    silver_lineups,
    silver_matches,
)
from touchline.sources.feeds import Feeds

SHOT_AND_RECOVERY = ("Shot", "Ball Recovery")

# Play patterns that start from a dead ball.
SET_PIECE_PATTERNS = ("From Corner", "From Free Kick", "From Throw In")


def chance_quality(events: DataFrame) -> DataFrame:
    """Per team: matches with an event, shots and xG in periods 1-4, xG per match and per shot."""
    shot = is_type("Shot") & in_play()
    agg = events.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_if(shot).alias("shots"),
        xg_sum(shot).alias("xg"),
    )
    return agg.withColumns(
        {"xg_per_match": safe_ratio("xg", "matches"), "xg_per_shot": safe_ratio("xg", "shots")}
    )


def conversion(events: DataFrame) -> DataFrame:
    """Per team with shots in periods 1-4: shots, goals, xG, goals per shot, goals minus xG."""
    shots = events.where(F.col("team_id").isNotNull() & is_type("Shot") & in_play())
    agg = shots.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"), xg_sum().alias("xg")
    )
    return agg.withColumns(
        {"conversion": safe_ratio("goals", "shots"), "goals_minus_xg": F.col("goals") - F.col("xg")}
    )


def extra_time_matches(events: DataFrame) -> DataFrame:
    """Matches with any cleaned event in period 3 or 4 (one row per match)."""
    return events.where(F.col("period").isin(3, 4)).select("match_id").distinct().withColumn("_et", F.lit(True))


def stints(lineups: DataFrame, events: DataFrame) -> DataFrame:
    """One row per lineup stint with its minutes on the pitch.

    A stint without an end lasts to 90:00, or 120:00 in a match that went to
    extra time; minutes are never negative.
    """
    rows = lineups.select("match_id", "team_id", "player_id", F.explode("positions").alias("s"))
    joined = rows.join(extra_time_matches(events), "match_id", "left")
    full = F.when(F.coalesce(F.col("_et"), F.lit(False)), F.lit(120 * 60)).otherwise(F.lit(90 * 60))
    end = F.coalesce(clock_seconds(F.col("s.to_time")), full)
    start = clock_seconds(F.col("s.from_time"))
    return joined.select(
        "match_id", "team_id", "player_id",
        (F.greatest(end - start, F.lit(0)) / 60.0).alias("minutes"),
        F.coalesce(F.col("s.start_reason") == "Starting XI", F.lit(False)).alias("started"),
    )


def player_minutes(lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes per player and match from the team-sheet stints; `started` for a Starting XI stint."""
    return stints(lineups, events).groupBy("match_id", "team_id", "player_id").agg(
        F.sum("minutes").alias("minutes"), F.max("started").alias("started")
    )


def per_90(lineups: DataFrame, events: DataFrame, min_minutes: float = 270) -> DataFrame:
    """Goals, shots and xG per 90 minutes for players with at least `min_minutes` played."""
    minutes = (
        stints(lineups, events).groupBy("player_id").agg(F.sum("minutes").alias("minutes"))
        .where(F.col("minutes") >= min_minutes)
    )
    shots = events.where(F.col("player_id").isNotNull() & is_type("Shot") & in_play())
    attack = shots.groupBy("player_id").agg(
        F.count_if(is_goal()).alias("goals"), F.count(F.lit(1)).alias("shots"), xg_sum().alias("xg")
    )
    out = minutes.join(attack, "player_id", "left").select(
        "player_id", "minutes",
        F.coalesce("goals", F.lit(0)).alias("goals"),
        F.coalesce("shots", F.lit(0)).alias("shots"),
        F.coalesce("xg", F.lit(0.0)).alias("xg"),
    )
    return out.withColumns({f"{c}_per90": safe_ratio(F.col(c) * 90, "minutes") for c in ("goals", "shots", "xg")})


def _pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation; null with fewer than 2 rows or zero variance."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def team_match_factors(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Team-match rows with win flag, possession share, shots and xG (periods 1-4).

    Only matches with both scores and at least one cleaned event in periods 1-4.
    The events are read once; what is kept of a match grows with its possessions.
    """
    per_possession = events.where(in_play()).groupBy("match_id", "possession", "possession_team_id", "team_id").agg(
        F.count_if(is_type("Shot")).alias("shots"), xg_sum(is_type("Shot")).alias("xg")
    )
    per_match = per_possession.groupBy("match_id").agg(
        F.collect_set("possession").alias("_all"),
        F.collect_set(F.when(F.col("possession").isNotNull(), F.struct("possession_team_id", "possession"))).alias("_owned"),
        F.collect_list(F.when(F.col("shots") > 0, F.struct("team_id", "shots", "xg"))).alias("_shots"),
    )
    scored = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    own = F.size(F.filter("_owned", lambda p: p["possession_team_id"] == F.col("team_id")))
    taken = F.filter("_shots", lambda s: s["team_id"] == F.col("team_id"))
    return team_results(scored).join(per_match, "match_id").select(
        "match_id", "team_id", "win",
        safe_ratio(own, F.size("_all")).alias("possession_share"),
        F.aggregate(taken, F.lit(0).cast("bigint"), lambda n, s: n + s["shots"]).alias("shots"),
        F.aggregate(taken, F.lit(0.0), lambda xg, s: xg + s["xg"]).alias("xg"),
    )


def outcome_drivers(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Correlation of possession share, shots and xG with winning, over team-match rows."""
    f = team_match_factors(matches, events)
    stats = f.agg(
        *[
            F.struct(
                F.lit(name).alias("factor"),
                F.count(F.col(name)).alias("rows"),
                _pearson(name, "win").alias("correlation"),
            ).alias(name)
            for name in ("possession_share", "shots", "xg")
        ]
    )
    return stats.select(F.inline(F.array("possession_share", "shots", "xg")))


def pitch_zones(
    events: DataFrame,
    length: float = 120.0,
    width: float = 80.0,
    nx: int = 6,
    ny: int = 4,
    types: Iterable[str] = SHOT_AND_RECOVERY,
) -> DataFrame:
    """Event counts per team, type and grid cell; points on or beyond an edge fall in the edge cell."""
    chosen = events.where(
        in_play() & F.col("event_type_name").isin(list(types))
        & F.col("location_x").isNotNull() & F.col("location_y").isNotNull()
    )

    def cell(v: str, size: float, n: int) -> Column:
        return F.least(F.greatest(F.floor(F.col(v) / size * n), F.lit(0)), F.lit(n - 1)).cast("int")

    return chosen.groupBy(
        "team_id", "event_type_name",
        cell("location_x", length, nx).alias("zone_x"), cell("location_y", width, ny).alias("zone_y"),
    ).agg(F.count(F.lit(1)).alias("events"))


def season_standings(matches: DataFrame) -> DataFrame:
    """League table of every competition season, ranked within the season (ties share a rank)."""
    rows = team_results(matches).join(
        matches.select("match_id", "competition_id", "season_id"), "match_id"
    )
    agg = rows.groupBy("competition_id", "season_id", "team_id").agg(
        F.max("team_name").alias("team_name"),
        F.count_distinct("match_id").alias("played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("draw").cast("bigint").alias("draws"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
    ).withColumn("points", 3 * F.col("wins") + F.col("draws"))
    w = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(), F.col("goals_for").desc()
    )
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, the smaller id as team_a."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    valid = matches.where(h.isNotNull() & a.isNotNull() & (h != a))
    home_is_a = h < a
    ga = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    gb = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    rows = valid.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"), ga.alias("ga"), gb.alias("gb"))
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("bigint").alias("a_goals"),
        F.coalesce(F.sum("gb"), F.lit(0)).cast("bigint").alias("b_goals"),
    )


def team_form(matches: DataFrame, last: int = 5) -> DataFrame:
    """Results of each team's last `last` matches with known scores and date, most recent first."""
    dated = matches.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & F.col("match_date").isNotNull()
    )
    rows = team_results(dated).where(F.col("team_id").isNotNull()).join(
        dated.select("match_id", "match_date", "kick_off"), "match_id"
    )
    w = Window.partitionBy("team_id").orderBy(
        F.col("match_date").desc(), F.col("kick_off").desc_nulls_last(), F.col("match_id").desc()
    )
    recent = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= last)
    letter = F.when(F.col("win") == 1, "W").when(F.col("draw") == 1, "D").otherwise("L")
    per_team = recent.groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", letter.alias("r"), "match_date"))).alias("_rs"),
        F.sum(3 * F.col("win") + F.col("draw")).cast("int").alias("points"),
    )
    return per_team.select(
        "team_id",
        F.array_join(F.transform("_rs", lambda s: s["r"]), "").alias("form"),
        "points",
        F.col("_rs")[0]["match_date"].alias("last_match_date"),
    )


def possession_share(events: DataFrame) -> DataFrame:
    """Each team's share of the possessions of each match, periods 1-4."""
    owners = (
        events.where(in_play() & F.col("possession").isNotNull() & F.col("possession_team_id").isNotNull())
        .groupBy("match_id", "possession")
        .agg(F.max("possession_team_id").alias("team_id"))
    )
    per_team = owners.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("possessions"))
    w = Window.partitionBy("match_id")
    return per_team.withColumn("share", F.col("possessions") / F.sum("possessions").over(w))


def xg_timeline(events: DataFrame) -> DataFrame:
    """Per team and match, shots and xG per minute with the running xG total."""
    shots = events.where(
        F.col("team_id").isNotNull() & F.col("minute").isNotNull() & is_type("Shot") & in_play()
    )
    per_minute = shots.groupBy("match_id", "team_id", "minute").agg(
        F.count(F.lit(1)).alias("shots"), xg_sum().alias("xg")
    )
    w = Window.partitionBy("match_id", "team_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn("cumulative_xg", F.sum("xg").over(w))


def pass_network(events: DataFrame) -> DataFrame:
    """Completed passes per passer and recipient within each match and team."""
    done = events.where(
        is_type("Pass") & F.col("pass_outcome").isNull() & F.col("team_id").isNotNull()
        & F.col("player_id").isNotNull() & F.col("pass_recipient_id").isNotNull()
    )
    return done.groupBy(
        "match_id", "team_id", F.col("player_id").alias("passer_id"), F.col("pass_recipient_id").alias("recipient_id")
    ).agg(F.count(F.lit(1)).alias("passes"), F.avg("pass_length").alias("mean_length"))


def goal_timing(events: DataFrame) -> DataFrame:
    """Shots, goals and xG per fifteen-minute interval (7 holds minute 105 onward)."""
    shots = events.where(is_type("Shot") & F.col("minute").isNotNull() & in_play())
    interval = F.least(F.floor(F.col("minute") / 15), F.lit(7)).cast("int")
    return shots.groupBy(interval.alias("interval")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"), xg_sum().alias("xg")
    )


def card_summary(lineups: DataFrame) -> DataFrame:
    """Cards per player, team and card type over all team sheets."""
    cards = lineups.select("match_id", "team_id", "player_id", F.explode("cards").alias("c"))
    return cards.groupBy("player_id", "team_id", F.col("c.card_type").alias("card_type")).agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("match_id").alias("matches")
    )


def referee_summary(matches: DataFrame) -> DataFrame:
    """Per referee: matches, goals and home, draw and away results."""
    h, a = F.col("home_score"), F.col("away_score")
    return matches.where(F.col("referee_id").isNotNull()).groupBy("referee_id").agg(
        F.max("referee_name").alias("referee_name"),
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.count_if(h > a).alias("home_wins"),
        F.count_if(h == a).alias("draws"),
        F.count_if(h < a).alias("away_wins"),
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per competition season: home wins, draws, away wins, goals per side and home points share."""
    h, a = F.col("home_score"), F.col("away_score")
    agg = matches.where(h.isNotNull() & a.isNotNull()).groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(h > a).alias("home_wins"),
        F.count_if(h == a).alias("draws"),
        F.count_if(h < a).alias("away_wins"),
        F.avg(h).alias("home_goals_per_match"),
        F.avg(a).alias("away_goals_per_match"),
    )
    won = 3 * F.col("home_wins") + F.col("draws")
    total = 3 * F.col("home_wins") + 3 * F.col("away_wins") + 2 * F.col("draws")
    return agg.withColumn("home_points_share", safe_ratio(won, total))


def with_season(events: DataFrame, matches: DataFrame, how: str = "left") -> DataFrame:
    """Events with competition_id and season_id of their match (null when the match is absent)."""
    return events.join(matches.select("match_id", "competition_id", "season_id"), "match_id", how)


def player_season_summary(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Player summary per competition season, so seasons are never merged."""
    keys = ["competition_id", "season_id", "player_id", "player_name", "team_id", "team_name"]
    rows = with_season(events.where(F.col("player_id").isNotNull()), matches)
    return rows.groupBy(*keys).agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.count_if(is_type("Shot") & in_play()).alias("shots"),
        F.count_if(is_goal() & in_play()).alias("goals"),
        F.round(xg_sum(in_play()), 3).alias("total_xg"),
    )


def player_name_variants(events: DataFrame) -> DataFrame:
    """Player ids seen under two or more exact spellings, with the sorted names."""
    named = events.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
    per_name = named.groupBy("player_id", "player_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("player_id")
        .agg(F.array_sort(F.collect_list("player_name")).alias("names"), F.sum("_n").alias("events"))
        .where(F.size("names") >= 2)
    )


def xg_calibration(events: DataFrame) -> DataFrame:
    """Shots, goals, mean xG and goal rate per tenth of the xG scale."""
    shots = events.where(is_type("Shot") & F.col("shot_xg").isNotNull() & in_play())
    b = F.least(F.floor(F.col("shot_xg") * 10), F.lit(9)).cast("int")
    agg = shots.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"), F.avg("shot_xg").alias("mean_xg")
    )
    return agg.withColumn("goal_rate", F.col("goals") / F.col("shots"))


def frame_coverage(events: DataFrame, frames: DataFrame) -> DataFrame:
    """Per match: cleaned events, those with a freeze frame, and the share."""
    framed_ids = frames.select(F.col("event_uuid").alias("event_id")).where("event_id IS NOT NULL").distinct()
    marked = events.select("match_id", "event_id").join(
        framed_ids.withColumn("_framed", F.lit(True)), "event_id", "left"
    )
    agg = marked.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce("_framed", F.lit(False))).alias("framed")
    )
    return agg.withColumn("share", F.col("framed") / F.col("events"))


def approx_distinct_players(matches: DataFrame, events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players (HyperLogLog++) and exact event rows per competition season."""
    rows = with_season(events.where(F.col("player_id").isNotNull()), matches, "inner")
    return rows.groupBy("competition_id", "season_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_xg_quantiles(matches: DataFrame, events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shot xG per competition."""
    shots = events.where(is_type("Shot") & F.col("shot_xg").isNotNull() & in_play())
    rows = with_season(shots, matches, "inner")
    q = F.percentile_approx("shot_xg", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("competition_id").agg(F.count(F.lit(1)).alias("shots"), q.alias("_q")).select(
        "competition_id", "shots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def pressure_success(events: DataFrame, seconds: int = 5, slice_seconds: int = 600) -> DataFrame:
    """Per team: pressures, and those followed by the team's own ball recovery within `seconds`.

    A pressure at match clock t (minute * 60 + second, periods 1-4) succeeds
    when the same team records a `Ball Recovery` in the same match and period
    at a clock in [t, t + seconds]. The look-ahead window runs over one team's
    events in one period of one match, cut into `slice_seconds` slices so that
    no window group grows with the data; a recovery in the first `seconds` of
    a slice is also placed in the slice before, which keeps the answer exact.
    """
    if seconds > slice_seconds:
        raise ValueError("seconds must not exceed slice_seconds")
    rows = events.where(
        F.col("team_id").isNotNull() & in_play() & F.col("minute").isNotNull() & F.col("second").isNotNull()
        & F.col("event_type_name").isin("Pressure", "Ball Recovery")
    ).select(
        "match_id", "team_id", "period", "event_type_name",
        (F.col("minute") * 60 + F.col("second")).cast("bigint").alias("t"),
    )
    own = F.floor(F.col("t") / slice_seconds).cast("bigint")
    slices = F.when(
        is_type("Ball Recovery") & (F.pmod(F.col("t"), F.lit(slice_seconds)) < seconds) & (own > 0),
        F.array(own, own - 1),
    ).otherwise(F.array(own))
    placed = rows.withColumn("slice", F.explode(slices)).withColumn("_home", F.col("slice") == own)
    ahead = (
        Window.partitionBy("match_id", "period", "team_id", "slice").orderBy("t").rangeBetween(0, seconds)
    )
    marked = placed.withColumn(
        "_recovered", F.max(F.coalesce(is_type("Ball Recovery"), F.lit(False)).cast("int")).over(ahead)
    )
    pressures = marked.where(is_type("Pressure") & F.col("_home"))
    agg = pressures.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("pressures"), F.count_if(F.col("_recovered") == 1).alias("successful")
    )
    return agg.withColumn("success_rate", F.col("successful") / F.col("pressures"))


def pressure_success_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's pressures followed by its own ball recovery within five seconds."""
    return pressure_success(_events(spark, root))


def match_momentum(matches: DataFrame, events: DataFrame, minutes: int = 10) -> DataFrame:
    """Per match and `minutes`-long interval of play: home and away xG, their difference and its running total.

    Shots in periods 1-4 with a known minute count; the interval is
    floor(minute / minutes). Only intervals with a shot appear. The running
    window covers one match, a bounded group.
    """
    shots = events.where(is_type("Shot") & in_play() & F.col("minute").isNotNull()).select(
        "match_id", "team_id", "shot_xg", F.floor(F.col("minute") / minutes).cast("int").alias("interval")
    )
    sides = matches.select("match_id", "home_team_id", "away_team_id")
    per = shots.join(sides, "match_id").groupBy("match_id", "interval").agg(
        xg_sum(F.col("team_id") == F.col("home_team_id")).alias("home_xg"),
        xg_sum(F.col("team_id") == F.col("away_team_id")).alias("away_xg"),
    ).withColumn("xg_difference", F.col("home_xg") - F.col("away_xg"))
    w = Window.partitionBy("match_id").orderBy("interval").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_difference", F.sum("xg_difference").over(w))


def match_momentum_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """xG swing between the sides per ten minutes of each cleaned match."""
    return match_momentum(_matches(spark, root), _events(spark, root))


def set_piece_share(events: DataFrame, patterns: Iterable[str] = SET_PIECE_PATTERNS) -> DataFrame:
    """Per team: shots and xG in periods 1-4, and the share of each from set-piece play patterns."""
    shots = events.where(F.col("team_id").isNotNull() & is_type("Shot") & in_play())
    set_piece = F.coalesce(F.col("play_pattern_name").isin(list(patterns)), F.lit(False))
    agg = shots.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(set_piece).alias("set_piece_shots"),
        xg_sum().alias("xg"),
        xg_sum(set_piece).alias("set_piece_xg"),
    )
    return agg.withColumns({
        "shot_share": F.col("set_piece_shots") / F.col("shots"),
        "xg_share": safe_ratio("set_piece_xg", "xg"),
    })


def set_piece_share_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's shots and xG that come from corners, free kicks and throw-ins."""
    return set_piece_share(_events(spark, root))


# Jobs over a feeds root: (spark, root) -> DataFrame.


def _events(spark: SparkSession, root: str) -> DataFrame:
    return silver_events(Feeds(spark, root).events)


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return silver_matches(Feeds(spark, root).matches)


def _lineups(spark: SparkSession, root: str) -> DataFrame:
    return silver_lineups(Feeds(spark, root).lineups)


def chance_quality_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Chance quality per team."""
    return chance_quality(_events(spark, root))


def conversion_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Shot conversion per team."""
    return conversion(_events(spark, root))


def per_90_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-90 attacking output of players with 270 minutes or more."""
    return per_90(_lineups(spark, root), _events(spark, root))


def player_minutes_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of every listed player in every match."""
    return player_minutes(_lineups(spark, root), _events(spark, root))


def outcome_drivers_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of match factors with winning."""
    return outcome_drivers(_matches(spark, root), _events(spark, root))


def pitch_zones_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Shots and ball recoveries per 6 x 4 pitch zone."""
    return pitch_zones(_events(spark, root))


def season_standings_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """League tables of all competition seasons."""
    return season_standings(_matches(spark, root))


def head_to_head_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head records of all pairs that met."""
    return head_to_head(_matches(spark, root))


def team_form_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Last five results of every team."""
    return team_form(_matches(spark, root))


def possession_share_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Possession shares per match and team."""
    return possession_share(_events(spark, root))


def xg_timeline_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Running xG per team through each match."""
    return xg_timeline(_events(spark, root))


def pass_network_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Completed-pass network per match and team."""
    return pass_network(_events(spark, root))


def goal_timing_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Goals and xG per fifteen minutes."""
    return goal_timing(_events(spark, root))


def card_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Cards per player, team and type."""
    return card_summary(_lineups(spark, root))


def referee_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Referee records."""
    return referee_summary(_matches(spark, root))


def home_advantage_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Home advantage per competition season."""
    return home_advantage(_matches(spark, root))


def player_season_summary_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Player summary per competition season."""
    return player_season_summary(_matches(spark, root), _events(spark, root))


def player_name_variants_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Players with several spellings."""
    return player_name_variants(_events(spark, root))


def xg_calibration_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Calibration of xG against goals."""
    return xg_calibration(_events(spark, root))


def frame_coverage_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Freeze-frame coverage per match."""
    return frame_coverage(_events(spark, root), Feeds(spark, root).frames)


def approx_distinct_players_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per competition season."""
    return approx_distinct_players(_matches(spark, root), _events(spark, root))


def approx_xg_quantiles_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate shot xG percentiles per competition."""
    return approx_xg_quantiles(_matches(spark, root), _events(spark, root))


# SQL of the expected result (DuckDB dialect) over the feed tables.

_E = f"({SILVER_EVENTS_SQL})"
_M = f"({SILVER_MATCHES_SQL})"
_L = f"({SILVER_LINEUPS_SQL})"
_PLAY = "coalesce(period <= 4, false)"

CHANCE_QUALITY_SQL = f"""
SELECT team_id, count(DISTINCT match_id) AS matches,
       count(*) FILTER (WHERE event_type_name = 'Shot' AND {_PLAY}) AS shots,
       coalesce(sum(coalesce(shot_xg, 0)) FILTER (WHERE event_type_name = 'Shot' AND {_PLAY}), 0) AS xg,
       coalesce(sum(coalesce(shot_xg, 0)) FILTER (WHERE event_type_name = 'Shot' AND {_PLAY}), 0)
         / count(DISTINCT match_id) AS xg_per_match,
       coalesce(sum(coalesce(shot_xg, 0)) FILTER (WHERE event_type_name = 'Shot' AND {_PLAY}), 0)
         / nullif(count(*) FILTER (WHERE event_type_name = 'Shot' AND {_PLAY}), 0) AS xg_per_shot
FROM {_E} WHERE team_id IS NOT NULL GROUP BY team_id
"""

CONVERSION_SQL = f"""
SELECT team_id, count(*) AS shots, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
       sum(coalesce(shot_xg, 0)) AS xg,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / count(*) AS conversion,
       count(*) FILTER (WHERE shot_outcome = 'Goal') - sum(coalesce(shot_xg, 0)) AS goals_minus_xg
FROM {_E} WHERE team_id IS NOT NULL AND event_type_name = 'Shot' AND {_PLAY} GROUP BY team_id
"""

_STINTS_SQL = f"""
WITH et AS (SELECT DISTINCT match_id FROM {_E} WHERE period IN (3, 4)),
s AS (SELECT match_id, team_id, player_id, unnest(positions) AS s FROM {_L}),
secs AS (
  SELECT s.match_id, team_id, player_id,
         CASE WHEN len(string_split(s.s.from_time, ':')) = 2 THEN
           TRY_CAST(string_split(s.s.from_time, ':')[1] AS BIGINT) * 60 + TRY_CAST(string_split(s.s.from_time, ':')[2] AS BIGINT) END AS st,
         coalesce(CASE WHEN len(string_split(s.s.to_time, ':')) = 2 THEN
           TRY_CAST(string_split(s.s.to_time, ':')[1] AS BIGINT) * 60 + TRY_CAST(string_split(s.s.to_time, ':')[2] AS BIGINT) END,
           CASE WHEN et.match_id IS NOT NULL THEN 7200 ELSE 5400 END) AS en,
         coalesce(s.s.start_reason = 'Starting XI', false) AS started
  FROM s LEFT JOIN et ON s.match_id = et.match_id)
SELECT match_id, team_id, player_id, greatest(en - st, 0) / 60.0 AS minutes, started FROM secs
"""

PLAYER_MINUTES_SQL = f"""
SELECT match_id, team_id, player_id, sum(minutes) AS minutes, bool_or(started) AS started
FROM ({_STINTS_SQL}) GROUP BY match_id, team_id, player_id
"""

PER_90_SQL = f"""
WITH mins AS (SELECT player_id, sum(minutes) AS minutes FROM ({_STINTS_SQL}) GROUP BY player_id
              HAVING sum(minutes) >= 270),
att AS (SELECT player_id, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, count(*) AS shots,
               sum(coalesce(shot_xg, 0)) AS xg
        FROM {_E} WHERE player_id IS NOT NULL AND event_type_name = 'Shot' AND {_PLAY} GROUP BY player_id)
SELECT m.player_id, minutes, coalesce(goals, 0) AS goals, coalesce(shots, 0) AS shots, coalesce(xg, 0.0) AS xg,
       coalesce(goals, 0) * 90 / minutes AS goals_per90, coalesce(shots, 0) * 90 / minutes AS shots_per90,
       coalesce(xg, 0.0) * 90 / minutes AS xg_per90
FROM mins m LEFT JOIN att a ON m.player_id = a.player_id
"""

_TEAM_RESULTS_OF_SCORED = f"""
SELECT match_id, home_team_id AS team_id, CAST(home_score > away_score AS INTEGER) AS win FROM {_M}
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
UNION ALL
SELECT match_id, away_team_id, CAST(away_score > home_score AS INTEGER) FROM {_M}
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
"""

OUTCOME_DRIVERS_SQL = f"""
WITH play AS (SELECT * FROM {_E} WHERE {_PLAY}),
allp AS (SELECT match_id, count(DISTINCT possession) AS n FROM play GROUP BY match_id),
own AS (SELECT match_id, possession_team_id AS team_id, count(DISTINCT possession) AS n FROM play
        WHERE possession_team_id IS NOT NULL GROUP BY ALL),
sh AS (SELECT match_id, team_id, count(*) AS shots, sum(coalesce(shot_xg, 0)) AS xg FROM play
       WHERE team_id IS NOT NULL AND event_type_name = 'Shot' GROUP BY ALL),
f AS (SELECT r.win, coalesce(own.n, 0) / nullif(allp.n, 0) AS possession_share,
             coalesce(sh.shots, 0) AS shots, coalesce(sh.xg, 0.0) AS xg
      FROM ({_TEAM_RESULTS_OF_SCORED}) r JOIN allp ON r.match_id = allp.match_id
      LEFT JOIN own ON own.match_id = r.match_id AND own.team_id = r.team_id
      LEFT JOIN sh ON sh.match_id = r.match_id AND sh.team_id = r.team_id)
SELECT 'possession_share' AS factor, count(possession_share) AS rows,
       CASE WHEN stddev_samp(possession_share) > 0 AND stddev_samp(win) > 0 THEN
         covar_samp(possession_share, win) / (stddev_samp(possession_share) * stddev_samp(win)) END AS correlation FROM f
UNION ALL
SELECT 'shots', count(shots), CASE WHEN stddev_samp(shots) > 0 AND stddev_samp(win) > 0 THEN
         covar_samp(shots, win) / (stddev_samp(shots) * stddev_samp(win)) END FROM f
UNION ALL
SELECT 'xg', count(xg), CASE WHEN stddev_samp(xg) > 0 AND stddev_samp(win) > 0 THEN
         covar_samp(xg, win) / (stddev_samp(xg) * stddev_samp(win)) END FROM f
"""

PITCH_ZONES_SQL = f"""
SELECT team_id, event_type_name,
       CAST(least(greatest(floor(location_x / 120.0 * 6), 0), 5) AS INTEGER) AS zone_x,
       CAST(least(greatest(floor(location_y / 80.0 * 4), 0), 3) AS INTEGER) AS zone_y,
       count(*) AS events
FROM {_E}
WHERE {_PLAY} AND event_type_name IN ('Shot', 'Ball Recovery') AND location_x IS NOT NULL AND location_y IS NOT NULL
GROUP BY ALL
"""

SEASON_STANDINGS_SQL = f"""
WITH r AS (
  SELECT competition_id, season_id, match_id, home_team_id AS team_id, home_team_name AS team_name,
         home_score AS gf, away_score AS ga FROM {_M}
  UNION ALL
  SELECT competition_id, season_id, match_id, away_team_id, away_team_name, away_score, home_score FROM {_M}),
a AS (
  SELECT competition_id, season_id, team_id, max(team_name) AS team_name, count(DISTINCT match_id) AS played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses,
         CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against
  FROM r GROUP BY competition_id, season_id, team_id)
SELECT *, 3 * wins + draws AS points,
       CAST(rank() OVER (PARTITION BY competition_id, season_id
                         ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS rank
FROM a
"""

HEAD_TO_HEAD_SQL = f"""
WITH v AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS gb
  FROM {_M} WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(coalesce(sum(ga), 0) AS BIGINT) AS a_goals, CAST(coalesce(sum(gb), 0) AS BIGINT) AS b_goals
FROM v GROUP BY team_a, team_b
"""

TEAM_FORM_SQL = f"""
WITH d AS (SELECT * FROM {_M} WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND match_date IS NOT NULL),
r AS (
  SELECT match_id, match_date, kick_off, home_team_id AS team_id, home_score AS gf, away_score AS ga FROM d
  UNION ALL SELECT match_id, match_date, kick_off, away_team_id, away_score, home_score FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, kick_off DESC NULLS LAST,
                                   match_id DESC) AS k
      FROM r WHERE team_id IS NOT NULL)
SELECT team_id,
       string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, '' ORDER BY k) AS form,
       CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS INTEGER) AS points,
       max(match_date) FILTER (WHERE k = 1) AS last_match_date
FROM n WHERE k <= 5 GROUP BY team_id
"""

POSSESSION_SHARE_SQL = f"""
WITH o AS (SELECT match_id, possession, max(possession_team_id) AS team_id FROM {_E}
           WHERE {_PLAY} AND possession IS NOT NULL AND possession_team_id IS NOT NULL GROUP BY ALL),
t AS (SELECT match_id, team_id, count(*) AS possessions FROM o GROUP BY ALL)
SELECT match_id, team_id, possessions, possessions / sum(possessions) OVER (PARTITION BY match_id) AS share FROM t
"""

XG_TIMELINE_SQL = f"""
WITH m AS (SELECT match_id, team_id, minute, count(*) AS shots, sum(coalesce(shot_xg, 0)) AS xg FROM {_E}
           WHERE team_id IS NOT NULL AND minute IS NOT NULL AND event_type_name = 'Shot' AND {_PLAY} GROUP BY ALL)
SELECT *, sum(xg) OVER (PARTITION BY match_id, team_id ORDER BY minute) AS cumulative_xg FROM m
"""

PASS_NETWORK_SQL = f"""
SELECT match_id, team_id, player_id AS passer_id, pass_recipient_id AS recipient_id, count(*) AS passes,
       avg(pass_length) AS mean_length
FROM {_E}
WHERE event_type_name = 'Pass' AND pass_outcome IS NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
  AND pass_recipient_id IS NOT NULL
GROUP BY ALL
"""

GOAL_TIMING_SQL = f"""
SELECT CAST(least(floor(minute / 15), 7) AS INTEGER) AS interval, count(*) AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, sum(coalesce(shot_xg, 0)) AS xg
FROM {_E} WHERE event_type_name = 'Shot' AND minute IS NOT NULL AND {_PLAY} GROUP BY ALL
"""

CARD_SUMMARY_SQL = f"""
WITH c AS (SELECT match_id, team_id, player_id, unnest(cards) AS c FROM {_L})
SELECT player_id, team_id, c.card_type AS card_type, count(*) AS cards, count(DISTINCT match_id) AS matches
FROM c GROUP BY ALL
"""

REFEREE_SUMMARY_SQL = f"""
SELECT referee_id, max(referee_name) AS referee_name, count(*) AS matches,
       CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goals,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins
FROM {_M} WHERE referee_id IS NOT NULL GROUP BY referee_id
"""

HOME_ADVANTAGE_SQL = f"""
SELECT competition_id, season_id, count(*) AS matches,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins,
       avg(home_score) AS home_goals_per_match, avg(away_score) AS away_goals_per_match,
       (3 * count(*) FILTER (WHERE home_score > away_score) + count(*) FILTER (WHERE home_score = away_score))
         / nullif(3 * count(*) FILTER (WHERE home_score > away_score)
                  + 3 * count(*) FILTER (WHERE home_score < away_score)
                  + 2 * count(*) FILTER (WHERE home_score = away_score), 0) AS home_points_share
FROM {_M} WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL
"""

PLAYER_SEASON_SUMMARY_SQL = f"""
SELECT m.competition_id, m.season_id, e.player_id, e.player_name, e.team_id, e.team_name,
       count(DISTINCT e.match_id) AS matches_played, count(*) AS total_events,
       count(*) FILTER (WHERE event_type_name = 'Pass') AS passes,
       count(*) FILTER (WHERE event_type_name = 'Shot' AND coalesce(period <= 4, false)) AS shots,
       count(*) FILTER (WHERE event_type_name = 'Shot' AND shot_outcome = 'Goal' AND coalesce(period <= 4, false)) AS goals,
       round(sum(CASE WHEN coalesce(period <= 4, false) THEN coalesce(shot_xg, 0) ELSE 0 END), 3) AS total_xg
FROM {_E} e LEFT JOIN {_M} m ON e.match_id = m.match_id
WHERE e.player_id IS NOT NULL
GROUP BY ALL
"""

PLAYER_NAME_VARIANTS_SQL = f"""
SELECT player_id, list_sort(list(DISTINCT player_name)) AS names, count(*) AS events
FROM {_E} WHERE player_id IS NOT NULL AND player_name IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT player_name) >= 2
"""

XG_CALIBRATION_SQL = f"""
SELECT CAST(least(floor(shot_xg * 10), 9) AS INTEGER) AS bin, count(*) AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, avg(shot_xg) AS mean_xg,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / count(*) AS goal_rate
FROM {_E} WHERE event_type_name = 'Shot' AND shot_xg IS NOT NULL AND {_PLAY} GROUP BY ALL
"""

FRAME_COVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT event_uuid FROM frame_feed WHERE event_uuid IS NOT NULL)
SELECT match_id, count(*) AS events, count(f.event_uuid) AS framed, count(f.event_uuid) / count(*) AS share
FROM {_E} e LEFT JOIN f ON e.event_id = f.event_uuid
GROUP BY match_id
"""

PRESSURE_SUCCESS_SQL = f"""
WITH r AS (SELECT match_id, team_id, period, event_type_name, CAST(minute * 60 + second AS BIGINT) AS t
           FROM {_E} WHERE team_id IS NOT NULL AND {_PLAY} AND minute IS NOT NULL AND second IS NOT NULL
             AND event_type_name IN ('Pressure', 'Ball Recovery')),
m AS (SELECT *, max(CAST(event_type_name = 'Ball Recovery' AS INTEGER)) OVER (
        PARTITION BY match_id, period, team_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING) AS rec
      FROM r)
SELECT team_id, count(*) AS pressures, count(*) FILTER (WHERE rec = 1) AS successful,
       count(*) FILTER (WHERE rec = 1) / count(*) AS success_rate
FROM m WHERE event_type_name = 'Pressure' GROUP BY team_id
"""

MATCH_MOMENTUM_SQL = f"""
WITH s AS (SELECT e.match_id, e.team_id, e.shot_xg, CAST(floor(e.minute / 10) AS INTEGER) AS interval,
                  m.home_team_id, m.away_team_id
           FROM {_E} e JOIN {_M} m ON e.match_id = m.match_id
           WHERE e.event_type_name = 'Shot' AND coalesce(e.period <= 4, false) AND e.minute IS NOT NULL),
p AS (SELECT match_id, interval,
             sum(CASE WHEN coalesce(team_id = home_team_id, false) THEN coalesce(shot_xg, 0) ELSE 0 END) AS home_xg,
             sum(CASE WHEN coalesce(team_id = away_team_id, false) THEN coalesce(shot_xg, 0) ELSE 0 END) AS away_xg
      FROM s GROUP BY match_id, interval)
SELECT *, home_xg - away_xg AS xg_difference,
       sum(home_xg - away_xg) OVER (PARTITION BY match_id ORDER BY interval) AS cumulative_difference
FROM p
"""

SET_PIECE_SHARE_SQL = f"""
SELECT team_id, count(*) AS shots,
       count(*) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In')) AS set_piece_shots,
       sum(coalesce(shot_xg, 0)) AS xg,
       coalesce(sum(coalesce(shot_xg, 0)) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In')), 0) AS set_piece_xg,
       count(*) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In')) / count(*) AS shot_share,
       coalesce(sum(coalesce(shot_xg, 0)) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In')), 0)
         / nullif(sum(coalesce(shot_xg, 0)), 0) AS xg_share
FROM {_E} WHERE team_id IS NOT NULL AND event_type_name = 'Shot' AND {_PLAY}
GROUP BY team_id
"""
