"""Changes between deliveries, and the profile of JSON fields."""

import json
from collections import defaultdict

from touchline.functions.columns import batch_of, file_match_id
from touchline.plans.source_changes import delivery_changes, field_types, source_schema
from touchline.sources.feeds import Feeds


def _changes(rows):
    """The changes by comparing plain sets of rows."""
    deliveries = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for match, batch, row in rows:
        deliveries[match][batch][row["id"]].add(json.dumps(row, sort_keys=True))
    found = {}
    for match, batches in deliveries.items():
        order = sorted(batches)
        for old, new in zip(order, order[1:]):
            for event in batches[old].keys() | batches[new].keys():
                a, b = (batches[x].get(event, set()) for x in (old, new))
                if a != b:
                    fields = sorted(f for f in rows[0][2] if a and b and len({frozenset(json.dumps(json.loads(r)[f]) for r in s) for s in (a, b)}) > 1)
                    found[match, new, old, event] = ("added" if not a else "removed" if not b else "changed", fields)
    return found


def test_delivery_changes(spark, sf01, odd):
    for root in (sf01, odd):
        records = Feeds(spark, root).events
        tagged = records.withColumns({"m": file_match_id("source_path"), "b": batch_of("source_path")}).where("id IS NOT NULL AND m IS NOT NULL")
        rows = [(r.pop("m"), r.pop("b"), r) for r in (t.asDict(recursive=True) for t in tagged.drop("source_path").collect())]
        found = {tuple(r[:4]): (r[4], r[5]) for r in delivery_changes(records).collect()}
        assert found == _changes(rows) and found


def test_added_removed_and_changed_events(spark):
    rows = [
        ("a", 1, None, "landing/1/events/7.json"), ("a", 1, None, "landing/1/events/7.json"), ("a", 1, None, "landing/2/events/7.json"),
        ("b", 1, 2, "landing/1/events/7.json"), ("b", 1, None, "landing/2/events/7.json"),
        ("c", 1, 1, "landing/1/events/7.json"), ("d", 1, 1, "landing/2/events/7.json"),
        ("e", 1, 1, "landing/1/events/8.json"), (None, 1, 1, "landing/2/events/8.json"), ("f", 1, 1, "landing/2/events/notes.json"),
    ]
    found = delivery_changes(spark.createDataFrame(rows, "id string, minute long, second long, source_path string")).collect()
    assert sorted(map(tuple, found)) == [
        (7, "2", "1", "b", "changed", ["second"]), (7, "2", "1", "c", "removed", []), (7, "2", "1", "d", "added", []),
    ]


def test_field_types():
    text = '[{"id": 1, "at": [1, 2.0, 1e2], "team": {"id": "7", "ok": true}}, {"id": null, "at": [], "cards": [{"t": []}]}]'
    assert field_types(text) == {
        ("id", "integer"): 1, ("id", "null"): 1, ("at", "array"): 2, ("at[]", "integer"): 1, ("at[]", "decimal"): 2, ("team", "object"): 1,
        ("team.id", "string"): 1, ("team.ok", "boolean"): 1, ("cards", "array"): 1, ("cards[]", "object"): 1, ("cards[].t", "array"): 1,
    }
    for broken in (None, "", "[{", '{"a": 1}', "[1]", '[{"a": NaN}]', '[{"a": 1}] x'):
        assert not field_types(broken)


def test_source_schema(spark):
    files = [("r1/competitions.json", '[{"a": 1}, {"a": 2}]'), ("r1/events/7.json", '[{"a": 1}]'), ("r1/events/8.json", '[{"a": 1}, {"a": "1"}]'), ("r1/events/9.json", "[{")]
    found = source_schema(spark.createDataFrame(files, "path string, content string")).collect()
    assert sorted(map(tuple, found)) == [
        ("r1", "competitions", "a", "integer", 2, 1), ("r1", "events", "a", "integer", 2, 2), ("r1", "events", "a", "string", 1, 1),
    ]
