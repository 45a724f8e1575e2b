"""Landing of whole releases against a plain walk through the listings, and writing single files."""

import hashlib
import json
import os

import pytest
from pyarrow import fs

from touchline import __main__ as command
from touchline.sources.files import put_file, storage
from touchline.sources.landing import MissingRequiredFiles, fetch_manifest
from touchline.sources.releases import land_releases, require_landed


def called_for(files):
    """(feed, source, destination) of every file that the listings call for."""

    def records(path):
        try:
            found = json.loads(files.get(path) or "")
        except ValueError:
            return []
        return [r for r in found if isinstance(r, dict)] if isinstance(found, list) else []

    out = set()
    for release in {p.split("/")[0] for p in files}:
        out.add(("competitions", f"{release}/competitions.json", f"{release}/competitions/competitions.json"))
        for c, s in {(r.get("competition_id"), r.get("season_id")) for r in records(f"{release}/competitions.json")}:
            if c is not None and s is not None:
                out.add(("matches", season := f"{release}/matches/{c}/{s}.json", f"{release}/matches/matches_{c}_{s}.json"))
                for m in {r.get("match_id") for r in records(season)} - {None}:
                    out |= {(feed, f"{release}/{feed}/{m}.json", f"{release}/{feed}/{m}.json") for feed in ("events", "lineups")}
    return out


def check_landing(spark, files, root):
    source = spark.createDataFrame(list(files.items()), "path string, content string")
    for _ in range(2):  # a rerun leaves the same files
        report = land_releases(source, root, parallelism=3).collect()
        assert {tuple(r)[:3] for r in report} == called_for(files) and len(report) == len(called_for(files))
        landed = [os.path.join(d, f) for d, _, names in os.walk(root) if "_report" not in d for f in names]
        assert sorted(landed) == sorted(f"{root}/{r['destination']}" for r in report if r["status"] == "copied")
        for r in report:
            data = files[r["source"]].encode() if r["source"] in files else None
            expected = ("missing", None, None) if data is None else ("copied", len(data), hashlib.sha256(data).hexdigest())
            assert (r["status"], r["size_bytes"], r["sha256"]) == expected
            assert data is None or open(f"{root}/{r['destination']}", "rb").read() == data
    return report


def test_releases_of_the_source(spark, sf01, tmp_path):
    files = {r["path"]: r["content"] for r in spark.read.parquet(f"{sf01}/source_files.parquet").collect()}
    assert {r["feed"] for r in check_landing(spark, files, f"{tmp_path}/landing")} == {"competitions", "matches", "events", "lineups"}


def test_odd_listings(spark, tmp_path):
    """Made-up releases: cut short, not an array, null and repeated ids, no listing, an empty file."""
    pair = {"competition_id": 1, "season_id": 2}
    files = {
        "a/competitions.json": json.dumps([pair, pair, {"competition_id": 1, "season_id": 3}, {"competition_id": 1, "season_id": 4}, {"competition_id": None, "season_id": 2}, {}, 7]),
        "a/matches/1/2.json": json.dumps([{"match_id": 5}, {"match_id": 5}, {"match_id": None}, {"match_id": 6, "x": ["é"]}]),
        "a/matches/1/3.json": '[{"match_id": 8}, {"match_id"',
        "a/matches/9/9.json": '[{"match_id": 10}]',
        "a/events/5.json": "",
        "a/lineups/5.json": "[]\n é",
        "b/competitions.json": json.dumps(pair),
        "c/events/1.json": "[]",
    }
    report = {r["source"]: r["status"] for r in check_landing(spark, files, f"{tmp_path}/landing")}
    assert report["a/matches/1/4.json"] == report["a/events/6.json"] == report["c/competitions.json"] == "missing"
    assert "a/matches/9/9.json" not in report and "b/matches/1/2.json" not in report


def test_command_fails_on_a_missing_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "local_session", lambda cores: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    listing = [("r/competitions.json", '[{"competition_id": 1, "season_id": 2}]'), ("r/matches/1/2.json", "[]")]
    for name, rows in (("whole", listing), ("lacking", listing[:1])):
        spark.createDataFrame(rows, "path string, content string").write.parquet(f"{tmp_path}/{name}")
    command.main(["land", "--source", f"{tmp_path}/whole", "--landing", f"{tmp_path}/landing"])
    with pytest.raises(MissingRequiredFiles, match="r/matches/1/2.json"):
        command.main(["land", "--source", f"{tmp_path}/lacking", "--landing", f"{tmp_path}/landing"])
    assert require_landed(spark.createDataFrame([("copied", "x")], "status string, source string")).count() == 1


def test_object_stores_are_written_or_refused(spark, tmp_path):
    files, path = storage("s3a://bucket/landing/a.json?region=eu-west-1")
    assert isinstance(files, fs.S3FileSystem) and path == "bucket/landing/a.json"
    files, path = storage("mock:///landing/a.json")
    files.create_dir("landing")
    assert put_file(files, path, [b"ab", b"c"]) == (3, hashlib.sha256(b"abc").hexdigest())
    with pytest.raises(ValueError):
        storage("nowhere://bucket/a.json")
    (tmp_path / "a.json").write_text("x")
    manifest = spark.createDataFrame([("events", "a.json", "a.json", True)], "feed string, source string, destination string, required boolean")
    status = fetch_manifest(manifest, str(tmp_path), "nowhere://bucket").first()
    assert status["status"] == "failed" and not os.path.exists("nowhere:")
