"""Landed JSON event files: broken files and unreadable values are set aside with reasons."""

import json
import os
import re

from touchline.plans import json_load

# Contents are made up for the test, broken ones included.
FILES = [
    ("r/events/1.json", '[{"id": "a", "index": 1, "minute": "-3"}, {"index": 1.0, "second": " 4"}, {"id": "b", "period": 1e0, "possession": true}]'),
    ("r/events/2.json", '[{"id": "a"}'),
    ("r/events/3.json", '[{"id": "a"}]]'),
    ("r/events/4.json", '[{"id": "a"}]}'),
    ("r/events/5.json", "[1]"),
    ("r/events/6.json", ""),
    ("r/events/7.json", "[]"),
    ("r/events/8.json", None),
    ("r/lineups/1.json", "["),
]


def test_reasons(spark):
    records = json_load.event_file_records(spark.createDataFrame(FILES, "path string, content string"))
    got = {(r.match_id, r.record): (r.event_id, r.reasons, r.bad_fields) for r in records.collect()}
    broken = (None, ["corrupt_file"], [])
    assert got == {
        (1, 0): ("a", [], []),
        (1, 1): (None, ["null_event_id", "bad_value"], ["index", "second"]),
        (1, 2): ("b", ["bad_value"], ["period", "possession"]),
        **{(n, None): broken for n in (2, 3, 4, 5, 6, 8)},
    }
    (event,) = json_load.typed_events(records.where("size(reasons) = 0")).collect()
    assert (event["id"], event["index"], event["minute"], event["match_id"]) == ("a", 1, -3, 1)


def test_loaded_and_rejected_records_are_those_of_the_readable_files(spark, sf01):
    files = spark.read.parquet(os.path.join(sf01, "source_files.parquet"))
    records = json_load.event_file_records(files).cache()
    readable, broken = 0, 0
    for path, content in files.select("path", "content").collect():
        if re.search(r"/events/[0-9]+\.json$", path):
            try:
                readable += len(json.loads(content))
            except ValueError:
                broken += 1
    assert broken and records.where("record IS NULL").count() == broken
    assert records.where("record IS NOT NULL").count() == readable
    assert json_load.typed_events(records.where("size(reasons) = 0")).where("id IS NULL").isEmpty()
