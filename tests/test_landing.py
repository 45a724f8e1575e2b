"""Landing manifest, inventory, gaps and deliveries; copying with status rows."""

import json
import os
import tempfile

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.sources import landing as la

CASES = [
    (la.landing_manifest_from_feeds, la.LANDING_MANIFEST_SQL),
    (la.landing_inventory_from_feeds, la.LANDING_INVENTORY_SQL),
    (la.landing_gaps_from_feeds, la.LANDING_GAPS_SQL),
    (la.late_deliveries_from_feeds, la.LATE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_for(root), sql)


def test_fetch_copies_and_reports_missing(spark):
    src = tempfile.mkdtemp(prefix="touchline-src-")
    dst = tempfile.mkdtemp(prefix="touchline-land-")
    os.makedirs(f"{src}/events")
    payload = json.dumps([{"id": "a", "text": "Arène  ✓"}]).encode("utf-8")
    with open(f"{src}/events/1.json", "wb") as f:
        f.write(payload)
    manifest = spark.createDataFrame(
        [("events", "events/1.json", "events/1.json", True), ("three-sixty", "three-sixty/1.json", "three-sixty/1.json", False)],
        "feed string, source string, destination string, required boolean",
    )
    status = la.fetch_manifest(manifest, f"file://{src}", dst, parallelism=2).collect()
    by_feed = {r["feed"]: r for r in status}
    assert by_feed["events"]["status"] == "copied"
    assert by_feed["three-sixty"]["status"] == "missing"
    with open(f"{dst}/events/1.json", "rb") as f:
        assert f.read() == payload
    la.require_fetched(spark.createDataFrame(status))
    missing_required = manifest.where("feed = 'events'").selectExpr(
        "feed", "'events/2.json' AS source", "'events/2.json' AS destination", "required")
    with pytest.raises(la.MissingRequiredFiles):
        la.require_fetched(la.fetch_manifest(missing_required, f"file://{src}", dst))


def test_required_gap_fails_run(spark, sf01):
    from touchline.sources.feeds import Feeds

    feeds = Feeds(spark, sf01)
    gaps = la.landing_gaps(feeds.matches, feeds.landed_files)
    if gaps.where("required").count():
        with pytest.raises(la.MissingRequiredFiles):
            la.require_complete(gaps)
    else:
        la.require_complete(gaps)


def test_listing_a_landing_folder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="touchline-list-"), "landing")
    for rel, body in [("20240101T0600/events/7.json", "[]"), ("20240301T0600/events/7.json", "[{}]"),
                      ("20240101T0600/lineups/7.json", "[]"), ("20240101T0600/competitions/competitions.json", "[]")]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write(body)
    listing = la.list_landed_files(spark, root)
    rows = {r["source_path"]: r for r in listing.collect()}
    assert rows["landing/20240301T0600/events/7.json"]["feed"] == "events"
    assert rows["landing/20240301T0600/events/7.json"]["size_bytes"] == 4
    inv = {r["feed"]: r for r in la.landing_inventory(listing).collect()}
    assert inv["events"]["files"] == 2 and inv["events"]["json_files"] == 2
    late = la.late_deliveries(listing).collect()
    assert [(r["match_id"], r["feed"], r["deliveries"]) for r in late] == [(7, "events", 2)]
