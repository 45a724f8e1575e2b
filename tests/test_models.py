"""Ratings and models against brute-force versions computed in plain Python."""

import math

import pytest

from touchline.plans import models
from touchline.plans.silver import silver_events, silver_matches
from touchline.sources.feeds import Feeds


def check_elo(matches):
    """Compare the ratings with a replay of all matches in order."""
    got = {r["team_id"]: r for r in models.team_elo(matches).collect()}
    rows = [
        r for r in matches.collect()
        if None not in (r["home_score"], r["away_score"], r["home_team_id"], r["away_team_id"], r["match_date"])
    ]
    rows.sort(key=lambda r: (r["match_date"], r["kick_off"] is not None, r["kick_off"] or "", r["match_id"]))
    rating, played, peak = {}, {}, {}
    for r in rows:
        h, a = r["home_team_id"], r["away_team_id"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r["home_score"] > r["away_score"] else 0.0 if r["home_score"] < r["away_score"] else 0.5
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (h, a):
            played[t] = played.get(t, 0) + 1
            peak[t] = max(peak.get(t, -math.inf), rating[t])
    assert set(got) == set(rating)
    for t, r in got.items():
        assert abs(r["rating"] - rating[t]) < 1e-9
        assert r["matches"] == played[t]
        assert abs(r["peak"] - peak[t]) < 1e-9


@pytest.mark.parametrize("which", ["sf01", "sf1"])
def test_elo_matches_sequential_replay(spark, request, which):
    check_elo(silver_matches(Feeds(spark, request.getfixturevalue(which)).matches))


def test_elo_rounds_stay_few_where_one_team_plays_every_match(spark, monkeypatch):
    rounds = []
    step = models._elo_round
    monkeypatch.setattr(models, "_elo_round", lambda state: rounds.append(1) or step(state))
    check_elo(spark.range(300).selectExpr(
        "id AS match_id", "date_add(DATE'2020-01-01', int(id)) AS match_date", "string(null) AS kick_off",
        "if(id % 2 = 0, 1, 2 + id % 7) AS home_team_id", "if(id % 2 = 0, 2 + id % 5, 1) AS away_team_id",
        "int(id % 3) AS home_score", "int(id % 4) AS away_score",
    ))
    assert len(rounds) < 60


def test_pass_influence_matches_power_iteration(spark, sf01):
    feeds = Feeds(spark, sf01)
    matches, events = silver_matches(feeds.matches), silver_events(feeds.events)
    got = {(r[0], r[1], r[2]): r[3] for r in models.pass_influence_rank(matches, events).collect()}
    groups = {}
    for r in models.pass_edges(matches, events).collect():
        groups.setdefault((r["season_id"], r["team_id"]), []).append((r["src"], r["dst"], r["w"]))
    assert groups
    for (season, team), edges in groups.items():
        nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
        n = len(nodes)
        out = {u: 0.0 for u in nodes}
        for u, _, w in edges:
            out[u] += w
        s = {u: 1.0 / n for u in nodes}
        for _ in range(500):
            dangling = sum(s[u] for u in nodes if out[u] == 0)
            new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
            for u, v, w in edges:
                new[v] += 0.85 * s[u] * w / out[u]
            s = new
        for u in nodes:
            assert abs(got[(season, team, u)] - s[u]) < 1e-8
        assert abs(sum(got[(season, team, u)] for u in nodes) - 1.0) < 1e-9


def test_outcome_model_beats_constant_guess(spark, sf01):
    out = models.outcome_model_from_feeds(spark, sf01).collect()
    assert out and all(0.0 <= r["win_probability"] <= 1.0 for r in out)
    rate = sum(r["win"] for r in out) / len(out)

    def logloss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(logloss(r["win_probability"], r["win"]) for r in out)
    constant = sum(logloss(rate, r["win"]) for r in out)
    assert model <= constant


def test_outcome_model_held_out(spark, sf1):
    """Fit on three quarters of the matches, score the rest: better than a constant guess."""
    from pyspark.sql import functions as F

    feeds = Feeds(spark, sf1)
    rows = models.win_model_rows(silver_matches(feeds.matches), silver_events(feeds.events))
    fold = F.pmod(F.xxhash64("match_id"), F.lit(4))
    train, test = rows.where(fold != 0), rows.where(fold == 0)
    model = models.fit_win_model(train)
    scored = models.score_win_model(model, test).collect()
    assert len(scored) >= 10
    rate = train.agg(F.avg("label")).first()[0]

    def logloss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    held = sum(logloss(r["win_probability"], r["win"]) for r in scored) / len(scored)
    constant = sum(logloss(rate, r["win"]) for r in scored) / len(scored)
    assert held < constant
