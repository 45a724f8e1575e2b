"""Reading landed JSON files: arrays per file, lineage from the path, dirty files included."""

import json
import os
import tempfile

from touchline.plans.silver import silver_events, silver_matches
from touchline.sources.feeds import Feeds


def _write(root, rel, payload):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False))


def _event(i, xg=None, kind="Pass"):
    # made-up events for the test
    e = {"id": f"e{i}", "index": i, "period": 1, "timestamp": "00:00:01.000", "minute": 0, "second": 1,
         "type": {"id": 1, "name": kind}, "possession": 1, "possession_team": {"id": 7, "name": "Équipe  "},
         "play_pattern": {"id": 1, "name": "Regular Play"}, "team": {"id": 7, "name": "Équipe  "},
         "location": [1.0]}
    if xg is not None:
        e["shot"] = {"statsbomb_xg": xg, "outcome": {"name": "Goal"}}
    return e


def test_landed_json_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="touchline-landing-"), "landing")
    _write(root, "20240101T0600/events/11.json", [_event(1), _event(2, 0.25, "Shot")])
    _write(root, "20240301T0600/events/11.json", [_event(2, 0.5, "Shot")])  # redelivered, revised xG
    _write(root, "20240301T0600/events/notes.json", [_event(3)])
    _write(root, "20240301T0600/events/12.json", '[{"id": "e9", "index": 1')  # truncated file, made up
    bad_type = [_event(20), dict(_event(21), index="oops"), _event(22)]  # one wrongly typed value, made up
    _write(root, "20240301T0600/events/13.json", bad_type)
    _write(root, "20240101T0600/matches/matches_1_2.json", [
        {"match_id": 11, "match_date": "2019-02-30", "home_score": 1, "away_score": 0,
         "home_team": {"home_team_id": 7, "home_team_name": "Équipe  "},
         "away_team": {"away_team_id": 8, "away_team_name": "東京"},
         "stadium": {"id": 3, "name": "Arène  "}}])
    feeds = Feeds(spark, root, landed_json=True)
    raw = feeds.events.collect()
    assert {r["source_path"] for r in raw} >= {"landing/20240101T0600/events/11.json", "landing/20240301T0600/events/notes.json"}
    events = {r["event_id"]: r for r in silver_events(feeds.events).collect()}
    assert set(events) == {"e1", "e2", "e20", "e21", "e22"}
    assert events["e21"]["event_index"] is None and events["e22"]["event_index"] == 22
    assert events["e2"]["shot_xg"] == 0.5 and events["e2"]["_source_file"] == "11.json"
    assert events["e1"]["location_x"] == 1.0 and events["e1"]["location_y"] is None
    assert events["e1"]["under_pressure"] is False and events["e1"]["team_name"] == "Équipe  "
    listed = {r["source_path"]: r["feed"] for r in feeds.landed_files.collect()}
    assert listed["landing/20240301T0600/events/notes.json"] == "events"
    m = silver_matches(feeds.matches).collect()[0]
    assert m["match_date"] is None and m["stadium_name"] == "Arène  " and m["winner"] == "Équipe  "
