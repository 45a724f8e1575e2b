"""An expected-goals model of our own: how likely a shot scores, from where it is taken and with what.

The model is a logistic regression with a penalty on its coefficients. Each
Newton step adds up the gradient and curvature over all shots in one aggregate,
so that the fit is exact and only some twenty sums reach the driver. The fitted
model is a small table, with which another process can score later shots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.gold import in_play, is_goal, is_type
from touchline.plans.silver import silver_events
from touchline.sources.feeds import Feeds
from touchline.sources.tables import TableStore, default_store, stage

FEATURES = ("distance", "angle", "header")
GOAL_X, LEFT_POST, RIGHT_POST = 120.0, 36.0, 44.0


def shot_features(events: DataFrame) -> DataFrame:
    """One row per shot in play but penalties: (event_id, goal, provider_xg) and the FEATURES.

    `distance` is that to the goal's centre, `angle` the one between the posts
    as seen from the ball, in radians, and `header` 1 for a header.
    """
    shots = events.where(
        is_type("Shot") & in_play() & F.col("location_x").isNotNull() & F.col("location_y").isNotNull() & ~F.col("shot_type").eqNullSafe("Penalty")
    )
    x, y = GOAL_X - F.col("location_x"), F.col("location_y")
    width = RIGHT_POST - LEFT_POST
    return shots.select(
        "event_id",
        is_goal().alias("goal"),
        F.col("shot_xg").alias("provider_xg"),
        F.hypot(x, y - (LEFT_POST + RIGHT_POST) / 2).alias("distance"),
        F.atan2(F.abs(x) * width, x * x + (LEFT_POST - y) * (RIGHT_POST - y)).alias("angle"),
        F.col("shot_body_part").eqNullSafe("Head").cast("double").alias("header"),
    )


@dataclass(frozen=True)
class ShotModel:
    """Log-odds of a goal: `intercept` plus, for each feature, coefficient * (value - mean) / deviation."""

    intercept: float
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    coefficients: tuple[float, ...]

    def scaled(self) -> list[Column]:
        """The standardised features; one that never changes is 0."""
        return [(F.col(f) - m) / d if d else F.lit(0.0) for f, m, d in zip(FEATURES, self.means, self.deviations)]

    def probability(self) -> Column:
        """The chance of a goal, over the columns of `shot_features`."""
        odds = sum((c * x for c, x in zip(self.coefficients, self.scaled())), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))

    def save(self, store: TableStore) -> None:
        """Write the model as the table `xg_model`."""
        rows = [("intercept", 0.0, 1.0, self.intercept), *zip(FEATURES, self.means, self.deviations, self.coefficients)]
        store.write(store.spark.createDataFrame(rows, "feature string, mean double, deviation double, coefficient double"), "xg_model")

    @classmethod
    def load(cls, store: TableStore) -> ShotModel:
        """The model that `save` wrote last."""
        rows = {r["feature"]: r for r in store.read("xg_model").collect()}
        return cls(rows["intercept"]["coefficient"], *(tuple(rows[f][c] for f in FEATURES) for c in ("mean", "deviation", "coefficient")))


def fit_shot_model(shots: DataFrame, tolerance: float = 1e-10) -> ShotModel:
    """The model with the least log loss, summed over all shots, plus half the sum of squared coefficients.

    If all shots are goals, or none is, the intercept is infinite. Newton steps
    end when the expected goals of every feature agree with the actual ones up
    to `tolerance` a shot.
    """
    moments = shots.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("goal").alias("goals"), *[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop)]
    ).first()
    n, goals, means, none = moments["n"], moments["goals"], tuple(moments[f"avg_{c}"] or 0.0 for c in FEATURES), (0.0,) * len(FEATURES)
    # rounding can leave a tiny deviation where all values are equal
    deviations = tuple(d if (d := moments[f"stddev_pop_{c}"] or 0.0) > 1e-12 * (1 + abs(m)) else 0.0 for c, m in zip(FEATURES, means))
    if goals in (0, n):
        return ShotModel(float("inf") if goals else float("-inf"), means, deviations, none)

    penalty = np.array([0.0] + [1.0] * len(FEATURES))
    weights, step, loss = np.array([np.log(goals / (n - goals)), *none]), np.zeros(len(penalty)), np.inf
    for _ in range(100):
        model = ShotModel(float(weights[0]), means, deviations, tuple(weights[1:].tolist()))
        p, x = F.col("p"), [F.lit(1.0), *model.scaled()]
        pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
        sums = shots.withColumn("p", model.probability()).agg(
            -F.sum(F.log(F.when(F.col("goal"), p).otherwise(1 - p))),
            *[F.sum((p - F.col("goal").cast("double")) * v) for v in x],
            *[F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs],
        ).first()
        now = sums[0] + (penalty * weights**2).sum() / 2
        if now > loss + 1e-9 * abs(loss):  # a step too far: take half of it
            step /= 2
            weights = weights - step
            continue
        loss, gradient, curvature = now, np.array(sums[1 : len(x) + 1]) + penalty * weights, np.diag(penalty)
        if np.abs(gradient).max() <= tolerance * n:
            break
        for (i, j), total in zip(pairs, sums[len(x) + 1 :]):
            curvature[i, j] += total
            curvature[j, i] = curvature[i, j]
        step = -np.linalg.solve(curvature, gradient)
        weights = weights + step
    return model


def xg_model(events: DataFrame, store: TableStore) -> DataFrame:
    """Every shot with the model's chance of a goal beside the provider's; the fitted model is stored."""
    shots = stage(shot_features(events), "shots")
    model = fit_shot_model(shots)
    model.save(store)
    return shots.select("event_id", "goal", model.probability().alias("model_xg"), "provider_xg")


def xg_model_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Fit the model on all shots and score them."""
    return xg_model(silver_events(Feeds(spark, root).events), default_store(spark))
