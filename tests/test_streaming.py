"""Streaming jobs: exactly-once results, also when the stream stops and restarts."""

import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.streaming import events as st

CASES = [
    (st.event_stream_ingest_from_feeds, st.EVENT_STREAM_INGEST_SQL),
    (st.stream_event_dedup_from_feeds, st.STREAM_EVENT_DEDUP_SQL),
    (st.live_team_match_stats_from_feeds, st.LIVE_TEAM_MATCH_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_and_rerun_adds_nothing(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck_for(sf01), sql, tol=1e-6)
    assert_same(job(spark, sf01), duck_for(sf01), sql, tol=1e-6)


RUN = """
import sys
from touchline.session import local_session
from touchline.streaming import events as st
spark = local_session(2, 2)
st.live_team_match_stats_from_feeds(spark, *sys.argv[1:]).count()
"""


def test_restart_in_another_process_with_files_out_of_order(spark, sf01):
    """Later landing batches arrive first; another process takes them in, this one goes on."""
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    feed = spark.read.parquet(f"{sf01}/event_feed.parquet")
    batch = F.split("source_path", "/")[1]
    batches = sorted(r[0] for r in feed.select(batch).distinct().collect())
    late = batch >= batches[len(batches) // 2]
    feed.where(late).write.parquet(f"{root}/event_feed.parquet")
    subprocess.run([sys.executable, "-c", RUN, root, f"{root}/state"], check=True, timeout=300)
    feed.where(~late).write.mode("append").parquet(f"{root}/event_feed.parquet")
    got = st.live_team_match_stats_from_feeds(spark, root, f"{root}/state")
    assert_same(got, duck_for(sf01), st.LIVE_TEAM_MATCH_STATS_SQL, tol=1e-6)


def test_feed_of_several_part_files(spark, sf01):
    """A feed stored as a folder of part files gives the rows that one file gives."""
    root = tempfile.mkdtemp(prefix="touchline-parts-")
    spark.read.parquet(f"{sf01}/event_feed.parquet").repartition(3).write.parquet(f"{root}/event_feed.parquet")
    assert_same(st.stream_event_dedup_from_feeds(spark, root), duck_for(sf01), st.STREAM_EVENT_DEDUP_SQL)
