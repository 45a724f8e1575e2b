"""Match features and bypassed opponents against plain versions."""

from collections import defaultdict
from statistics import fmean

import pytest

from touchline.plans.attack import opponents_bypassed
from touchline.plans.features import match_features
from touchline.plans.silver import silver_events, silver_matches
from touchline.sources.feeds import Feeds
from touchline.sources.tables import stage


@pytest.fixture(scope="module", params=["sf01", "odd"])
def cleaned(spark, request):
    feeds = Feeds(spark, request.getfixturevalue(request.param))
    return stage(silver_matches(feeds.matches), "m"), stage(silver_events(feeds.events), "e"), feeds.frames


def test_match_features(cleaned):
    matches, events, _ = cleaned
    xg = defaultdict(lambda: defaultdict(float))
    for e in events.where("period <= 4").select("match_id", "team_id", "event_type_name", "shot_xg").collect():
        xg[e["match_id"]][e["team_id"]] += (e["shot_xg"] or 0) if e["event_type_name"] == "Shot" else 0
    played = []
    for m in matches.collect():
        ids, scores = (m["home_team_id"], m["away_team_id"]), (m["home_score"], m["away_score"])
        if m["match_date"] is None or None in ids or ids[0] == ids[1]:
            continue
        for own, other in ((0, 1), (1, 0)):
            points = None if None in scores else 3 if scores[own] > scores[other] else int(scores[own] == scores[other])
            shown = (xg[m["match_id"]][ids[own]], xg[m["match_id"]][ids[other]]) if m["match_id"] in xg else (None, None)
            played.append((m["match_id"], ids[own], ids[other], own == 0, m["match_date"], points, *shown))
    found = {(r["match_id"], r["team_id"]): r for r in match_features(matches, events, days=60).collect()}
    assert len(found) == len(played) > 0
    for match, team, other, home, date, points, _, _ in played:
        before = [p for p in played if p[1] == team and 1 <= (date - p[4]).days <= 60]
        row = found[match, team]
        assert (row["opponent_id"], row["is_home"], row["match_date"], row["label"], row["earlier"]) == (other, home, date, points, len(before))
        assert row["rest_days"] == min(((date - p[4]).days for p in before), default=None)
        for name, at in (("points", 5), ("xg_for", 6), ("xg_against", 7)):
            known = [p[at] for p in before if p[at] is not None]
            assert row[name] == (pytest.approx(fmean(known)) if known else None)


def test_opponents_bypassed(cleaned):
    _, events, frames = cleaned
    standing = defaultdict(list)
    for f in frames.collect():
        standing[f["event_uuid"]].append([p["location"][0] for p in f["freeze_frame"] or [] if p["teammate"] is False and p["location"]])
    want = defaultdict(lambda: [0, 0, 0, 0])
    passes = events.where("event_type_name = 'Pass' AND pass_outcome IS NULL AND location_x IS NOT NULL AND pass_end_x IS NOT NULL")
    for p in passes.select("event_id", "player_id", "pass_recipient_id", "location_x", "pass_end_x").collect():
        if p["event_id"] in standing:
            n = max(sum(x is not None and p["location_x"] < x < p["pass_end_x"] for x in xs) for xs in standing[p["event_id"]])
            for player, at in ((p["player_id"], 0), (p["pass_recipient_id"], 2)):
                if player is not None:
                    want[player][at] += 1
                    want[player][at + 1] += n
    assert {r[0]: list(r[1:]) for r in opponents_bypassed(events, frames).collect()} == want
