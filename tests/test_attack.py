"""Threat, possessions, running scores, deserved points, the shot model and player names against plain versions."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from touchline.plans import attack, players, shot_model
from touchline.plans.silver import silver_events, silver_lineups, silver_matches
from touchline.sources.feeds import Feeds
from touchline.sources.tables import TableStore, default_store

PITCH_X, PITCH_Y = 12, 8


@pytest.fixture(scope="module", params=["sf01", "odd"])
def league(spark, request):
    """Cleaned matches and events, as DataFrames and as rows."""
    feeds = Feeds(spark, request.getfixturevalue(request.param))
    tables = default_store(spark)
    tables.write(silver_matches(feeds.matches), "m")
    tables.write(silver_events(feeds.events), "e")
    matches, events = tables.read("m"), tables.read("e")
    rows = [r for r in events.drop("_processed_at").collect() if r["period"] is not None and r["period"] <= 4]
    return matches, events, matches.drop("_processed_at").collect(), rows


def test_expected_threat(league):
    _, events, _, rows = league
    store = default_store(events.sparkSession)

    def cell(x, y):
        return min(max(math.floor(x / 10), 0), PITCH_X - 1), min(max(math.floor(y / 10), 0), PITCH_Y - 1)

    actions, goals, moves, passes = Counter(), Counter(), Counter(), defaultdict(list)
    for r in rows:
        if r["event_type_name"] in ("Shot", "Pass") and None not in (r["location_x"], r["location_y"]):
            c = cell(r["location_x"], r["location_y"])
            actions[c] += 1
            goals[c] += r["event_type_name"] == "Shot" and r["shot_outcome"] == "Goal"
            if r["event_type_name"] == "Pass" and r["pass_outcome"] is None and None not in (r["pass_end_x"], r["pass_end_y"]):
                end = cell(r["pass_end_x"], r["pass_end_y"])
                moves[c, end] += 1
                passes[r["player_id"]].append((c, end))
    value = dict.fromkeys(product(range(PITCH_X), range(PITCH_Y)), 0.0)
    for _ in range(20_000):
        new = {c: goals[c] / actions[c] if actions[c] else 0.0 for c in value}
        for (a, b), n in moves.items():
            new[a] += n * value[b] / actions[a]
        done = max(abs(new[c] - value[c]) for c in value) < 1e-13
        value = new
        if done:
            break
    found = {r["player_id"]: r for r in attack.expected_threat(events, store).collect()}
    assert set(found) == set(passes) - {None} and len(found) > 10
    for player, moved in passes.items():
        if player is not None:
            assert found[player]["passes"] == len(moved)
            assert found[player]["threat"] == pytest.approx(sum(value[b] - value[a] for a, b in moved), abs=0.0011)
    stored = {(r["cell_x"], r["cell_y"]): r["value"] for r in store.read("pitch_values").collect()}
    assert stored == pytest.approx(value, abs=1e-7)


def test_cells_that_only_pass_among_themselves_are_worth_nothing(spark):
    rows = [(0, 1, False, 5), (1, 0, False, 5), (2, 3, False, 1), (2, None, False, 1), (3, None, True, 1), (3, None, False, 3)]
    values = attack.cell_values(spark.createDataFrame(rows, "cell int, end_cell int, goal boolean, n long"))
    assert values[:5].tolist() == pytest.approx([0, 0, 0.125, 0.25, 0])


def test_xg_chain(league):
    _, events, _, rows = league
    possessions = defaultdict(list)
    for r in rows:
        if r["possession"] is not None and r["team_id"] is not None and r["team_id"] == r["possession_team_id"]:
            possessions[r["match_id"], r["possession"], r["team_id"]].append(r)
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (_, _, team), chain in possessions.items():
        shots = [r for r in chain if r["event_type_name"] == "Shot"]
        xg = sum(r["shot_xg"] or 0 for r in shots)
        for player in {r["player_id"] for r in chain} - {None}:
            took = player in {r["player_id"] for r in shots}
            for i, v in enumerate((1, bool(shots), xg, 0 if took else xg)):
                expected[player, team][i] += v
    found = {(r["player_id"], r["team_id"]): list(r)[2:] for r in attack.xg_chain(events).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(v) and found[k][3] <= found[k][2] for k, v in expected.items())


def test_game_state(league):
    matches, events, match_rows, rows = league
    by_match, expected = defaultdict(list), defaultdict(lambda: [0.0, 0, 0, 0.0])
    for r in rows:
        by_match[r["match_id"]].append(r)
    for m in match_rows:
        teams = m["home_team_id"], m["away_team_id"]
        if None in teams or teams[0] == teams[1]:
            continue
        order = sorted((r for r in by_match[m["match_id"]] if r["team_id"] in teams), key=lambda r: (r["period"], r["event_index"], r["event_id"]))
        score = dict.fromkeys(teams, 0)

        def state(team):
            lead = score[team] - sum(v for t, v in score.items() if t != team)
            return team, "leading" if lead > 0 else "trailing" if lead < 0 else "level"

        for r, after in zip(order, [*order[1:], None]):
            own = expected[state(r["team_id"])]
            for t in teams:
                expected[state(t)]
            shot = r["event_type_name"] == "Shot"
            own[1] += r["event_type_name"] == "Pass"
            own[2] += shot
            own[3] += (r["shot_xg"] or 0) if shot else 0
            score[r["team_id"]] += (shot and r["shot_outcome"] == "Goal") or r["event_type_name"] == "Own Goal For"
            for t in teams:
                same = after is not None and after["period"] == r["period"]
                expected[state(t)][0] += max(0, (after["minute"] - r["minute"]) * 60 + after["second"] - r["second"]) / 60 if same else 0
    found = {(r["team_id"], r["state"]): list(r)[2:] for r in attack.game_state(matches, events).collect()}
    assert set(found) == set(expected) and len(found) > 10
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_goals_from_independent_shots_equal_trying_all_outcomes(spark):
    from pyspark.sql import functions as F

    chances = [0.1, 0.5, 0.0, 1.0, 0.25]
    expected = [0.0] * (len(chances) + 1)
    for scored in product((0, 1), repeat=len(chances)):
        expected[sum(scored)] += math.prod(p if s else 1 - p for p, s in zip(chances, scored))
    found = spark.range(1).select(attack.goal_distribution(F.lit(chances)).alias("p")).first()["p"]
    assert found == pytest.approx(expected)


def test_expected_points(league):
    matches, events, match_rows, rows = league
    shots, seen, expected = defaultdict(list), set(), defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        seen.add(r["match_id"])
        if r["event_type_name"] == "Shot":
            shots[r["match_id"], r["team_id"]].append(min(max(r["shot_xg"] or 0.0, 0.0), 1.0))
    for m in match_rows:
        sides = [(m["home_team_id"], m["home_score"]), (m["away_team_id"], m["away_score"])]
        if m["match_id"] not in seen or None in sides[0] + sides[1]:
            continue
        goals = []
        for team, _ in sides:
            p = np.array([1.0])
            for chance in shots[m["match_id"], team]:
                p = np.convolve(p, [1 - chance, chance])
            goals.append(p)
        joint = np.outer(*goals)
        win, draw, loss = np.tril(joint, -1).sum(), np.trace(joint), np.triu(joint, 1).sum()
        for (team, ours), (_, theirs), won in ((*sides, win), (*sides[::-1], loss)):
            row = expected[m["competition_id"], m["season_id"], team]
            row[0] += 1
            row[1] += 3 if ours > theirs else int(ours == theirs)
            row[2] += 3 * won + draw
    found = {tuple(r)[:3]: list(r)[3:] for r in attack.expected_points(matches, events).collect()}
    assert set(found) == set(expected) and len(found) > 10
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_shot_model_has_the_least_loss(league, spark):
    _, events, _, rows = league
    store = default_store(spark)
    found = {r["event_id"]: r for r in shot_model.xg_model(events, store).collect()}
    shots = [r for r in rows if r["event_type_name"] == "Shot" and None not in (r["location_x"], r["location_y"]) and r["shot_type"] != "Penalty"]
    assert set(found) == {r["event_id"] for r in shots}
    goal = np.array([r["shot_outcome"] == "Goal" for r in shots], float)
    x = []
    for r in shots:
        dx, y = 120 - r["location_x"], r["location_y"]
        to = [np.array([dx, post - y]) for post in (36, 44)]
        size = math.hypot(*to[0]) * math.hypot(*to[1])
        x.append([math.hypot(dx, y - 40), math.acos(min(1, max(-1, to[0] @ to[1] / size))) if size else 0.0, r["shot_body_part"] == "Head"])
    x = np.array(x, float)
    deviation = x.std(axis=0)
    x = np.where(deviation > 0, (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)
    w = np.zeros(4)
    design = np.column_stack([np.ones(len(x)), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        ridge = np.diag([0, 1, 1, 1])
        w -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, design.T @ (p - goal) + ridge @ w)
    for r, p in zip(shots, 1 / (1 + np.exp(-design @ w))):
        assert found[r["event_id"]]["model_xg"] == pytest.approx(p, abs=1e-6)
        assert found[r["event_id"]]["provider_xg"] == r["shot_xg"]
    assert sum(r["model_xg"] for r in found.values()) == pytest.approx(goal.sum())
    again = shot_model.ShotModel.load(TableStore(spark, store.root))  # as another process would
    rescored = shot_model.shot_features(events).select("event_id", again.probability().alias("p")).collect()
    assert all(r["p"] == found[r["event_id"]]["model_xg"] for r in rescored)


@pytest.mark.parametrize("goal", [True, False])
def test_shot_model_without_two_outcomes(spark, goal):
    shots = spark.createDataFrame([("a", goal, 10.0, 0.5, 0.0), ("b", goal, 20.0, 0.2, 0.0)], "event_id string, goal boolean, distance double, angle double, header double")
    assert [r[0] for r in shots.select(shot_model.fit_shot_model(shots).probability()).collect()] == [float(goal)] * 2
    assert shots.limit(0).select(shot_model.fit_shot_model(shots.limit(0)).probability()).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_silver_players(spark, request, which):
    feeds = Feeds(spark, request.getfixturevalue(which))
    sources = [silver_lineups(feeds.lineups).collect(), [r for r in silver_events(feeds.events).collect() if r["player_id"] is not None]]
    names, countries, matches, teams = defaultdict(Counter), defaultdict(Counter), defaultdict(set), defaultdict(set)
    for i, rows in enumerate(sources):
        for r in rows:
            player = r["player_id"]
            matches[player, i].add(r["match_id"])
            teams[player].add(r["team_id"])
            names[player, i].update([r["player_name"]] if r["player_name"] is not None else [])
            if i == 0 and r["country_name"] is not None:
                countries[player].update([r["country_name"]])

    def top(counts):
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    expected = {
        p: (top(names[p, 0]) or top(names[p, 1]), top(countries[p]), len(matches[p, 0]), len(matches[p, 1]), len(found - {None})) for p, found in list(teams.items())
    }
    found = players.silver_players_from_feeds(spark, request.getfixturevalue(which)).collect()
    assert {r["player_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
