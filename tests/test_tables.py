"""Jobs that write tables: raw ingest, refreshes, CSV export, history and merges."""

import datetime as dt
import tempfile

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.plans import bronze, history, refresh

CASES = [
    (bronze.bronze_ingest_from_feeds, refresh.BRONZE_INGEST_SQL),
    (refresh.full_refresh_from_feeds, refresh.FULL_REFRESH_SQL),
    (refresh.csv_export_from_feeds, refresh.CSV_EXPORT_SQL),
    (history.bronze_history_from_feeds, history.BRONZE_HISTORY_SQL),
    (history.matches_upsert_from_feeds, history.MATCHES_UPSERT_SQL),
    (history.events_upsert_from_feeds, history.EVENTS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck_for(sf01), sql)


def test_rerun_leaves_same_rows(spark, sf01):
    """Two full runs with a fixed clock give identical tables; no table doubles."""
    from touchline.sources.feeds import Feeds
    from touchline.sources.tables import TableStore

    root = tempfile.mkdtemp(prefix="touchline-store-")
    store = TableStore(spark, root)
    ts = dt.datetime(2024, 5, 1, 6, 0, 0)
    first = refresh.full_refresh(Feeds(spark, sf01), store, f"{root}/exports", ts).collect()
    snapshot = sorted(store.read("gold_match_summary").collect())
    second = refresh.full_refresh(Feeds(spark, sf01), store, f"{root}/exports", ts).collect()
    assert sorted(first) == sorted(second)
    assert sorted(store.read("gold_match_summary").collect()) == snapshot


def test_csv_round_trip_keeps_text_and_integers(spark):
    from touchline.sources.tables import export_csv, read_csv_export

    schema = "referee_id bigint, stadium_name string, ts timestamp"
    rows = [(7, "Arène  ", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), (None, " 東京 \"x\", y", None)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="touchline-csv-") + "/t"
    assert export_csv(df, path, single_file=True) == 2
    back = sorted(read_csv_export(spark, path, schema).collect(), key=lambda r: r[0] or 0)
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0] or 0)
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(f"{path}/*.csv"))
    assert "7," in text and "7.0" not in text


def test_history_reload_replaces_only_that_batch(spark, sf01):
    from touchline.sources.feeds import Feeds
    from touchline.sources.tables import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="touchline-hist-"))
    records = Feeds(spark, sf01).events
    total = history.load_history(store, records)
    batch = history.latest_batch(records)
    history.load_history(store, records, [batch])
    history.load_history(store, records, [batch])
    assert store.read("bronze_history").count() == total


def test_bronze_tables_keep_every_row(spark, sf01):
    n = bronze.bronze_events_from_feeds(spark, sf01).count()
    assert n == duck_for(sf01).sql("SELECT count(*) FROM event_feed").fetchall()[0][0]
    frames = bronze.bronze_frames_from_feeds(spark, sf01)
    assert "_source_path" not in frames.columns and "match_id" in frames.columns


def test_event_merge_order_does_not_matter(spark, sf01):
    """Batches applied one by one, all at once, or one twice give the same table."""
    from touchline.functions.columns import batch_of
    from touchline.sources.feeds import Feeds
    from touchline.sources.tables import TableStore

    records = Feeds(spark, sf01).events
    batches = sorted(r[0] for r in records.select(batch_of("source_path")).distinct().collect())
    cols = ["event_id", "match_id", "event_type_name", "shot_xg", "_source_file"]

    one = TableStore(spark, tempfile.mkdtemp(prefix="touchline-merge-"))
    for b in batches[:6]:
        history.apply_event_batch(one, records.where(batch_of("source_path") == b))
    history.apply_event_batch(one, records.where(batch_of("source_path") == batches[3]))

    allat = TableStore(spark, tempfile.mkdtemp(prefix="touchline-merge-"))
    history.apply_event_batch(allat, records.where(batch_of("source_path").isin(batches[:6])))

    a = sorted(tuple(r) for r in history.current_events(one).select(*cols).collect())
    b = sorted(tuple(r) for r in history.current_events(allat).select(*cols).collect())
    assert a == b and len(a) == len({r[0] for r in a})


def test_event_moving_to_another_match_leaves_no_copy(spark):
    """An id redelivered under another match belongs to that match only."""
    from touchline.sources.feeds import EVENT_SCHEMA, with_source_path
    from touchline.sources.tables import TableStore

    def records(rows):
        # made-up events: (id, type, xg, source_path)
        data = [
            {"id": i, "type": {"id": 1, "name": t}, "shot": {"statsbomb_xg": x} if x is not None else None,
             "source_path": p}
            for i, t, x, p in rows
        ]
        return spark.createDataFrame(data, with_source_path(EVENT_SCHEMA))

    store = TableStore(spark, tempfile.mkdtemp(prefix="touchline-move-"))
    history.apply_event_batch(store, records([("x", "Shot", 0.1, "landing/20240101T0600/events/1.json")]))
    history.apply_event_batch(store, records([("x", "Shot", 0.2, "landing/20240201T0600/events/2.json")]))
    rows = history.current_events(store).collect()
    assert [(r["event_id"], r["match_id"], r["shot_xg"]) for r in rows] == [("x", 2, 0.2)]


def test_failed_check_blocks_publishing(spark, sf01):
    """A player table without goals fails its check and is not written."""
    from touchline.plans.silver import silver_events, silver_matches
    from touchline.sources.feeds import Feeds
    from touchline.sources.tables import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="touchline-check-"))
    feeds = Feeds(spark, sf01)
    store.write(silver_matches(feeds.matches), "silver_matches")
    no_goals = silver_events(feeds.events).where("coalesce(shot_outcome, '') <> 'Goal'")
    store.write(no_goals, "silver_events")
    with pytest.raises(refresh.CheckFailed):
        refresh.gold_refresh(store, f"{store.root}/exports")
    assert not store.exists("gold_player_summary")


def test_another_process_reloads_one_batch_only(spark, sf01):
    """A store opened by a new process keeps the batches that it does not write."""
    import subprocess
    import sys

    from touchline.sources.feeds import Feeds
    from touchline.sources.tables import TableStore

    root = tempfile.mkdtemp(prefix="touchline-process-")
    store = TableStore(spark, root)
    records = Feeds(spark, sf01).events
    total = history.load_history(store, records)
    code = (
        "import sys; from touchline.session import local_session; from touchline.plans import history\n"
        "from touchline.sources.feeds import Feeds; from touchline.sources.tables import TableStore\n"
        "spark = local_session(cores=2); events = Feeds(spark, sys.argv[1]).events\n"
        "history.load_history(TableStore(spark, sys.argv[2]), events, [history.latest_batch(events)])"
    )
    subprocess.run([sys.executable, "-c", code, sf01, root], check=True, timeout=300, capture_output=True)
    assert store.read("bronze_history").count() == total


def test_stopped_write_leaves_the_old_version(spark):
    from pyspark.sql import functions as F
    from touchline.sources.tables import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="touchline-version-"))
    store.write(spark.range(3), "numbers")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.write(broken, "numbers")
    assert store.read("numbers").count() == 3
    store.write(spark.range(7), "numbers")
    assert store.read("numbers").count() == 7


def test_empty_text_survives_csv(spark):
    from touchline.sources.tables import export_csv, read_csv_export

    path = tempfile.mkdtemp(prefix="touchline-csv-") + "/t"
    export_csv(spark.createDataFrame([(1, ""), (2, None)], "id int, name string"), path)
    assert sorted(tuple(r) for r in read_csv_export(spark, path, "id int, name string").collect()) == [(1, ""), (2, None)]


def test_partitions_get_few_files_however_many_tasks_write(spark, tmp_path):
    from touchline.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "id % 20 AS batch")
    assert store.write(rows, "t", partition_by=["batch"]) == 400
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 20
    assert store.write(rows.where("batch = 3"), "t", partition_by=["batch"]) == 20
    assert store.write(rows.where("batch = 99"), "t", partition_by=["batch"]) == 0
    assert store.read("t").count() == 400


def test_many_small_batches_share_files(spark, tmp_path):
    """The number of files follows the rows written, not the number of batches."""
    from touchline.sources.feeds import EVENT_SCHEMA, with_source_path
    from touchline.sources.tables import TableStore

    def files():
        return list((tmp_path / "bronze_history").rglob("*.parquet"))

    # made-up events: two in each of 300 batches, and two whose path names no batch
    paths = [f"landing/{b:04d}/events/{b}.json" for b in range(300)] + ["events.json"]
    data = [{"id": f"{p}-{i}", "index": i, "source_path": p} for p in paths for i in range(2)]
    records = spark.createDataFrame(data, with_source_path(EVENT_SCHEMA)).repartition(4)
    store = TableStore(spark, str(tmp_path))
    assert history.load_history(store, records) == 602
    assert len(files()) < 50
    revised = records.where("source_path LIKE '%/0007/%'").selectExpr("* EXCEPT (index)", "index + 10 AS index")
    assert history.load_history(store, revised.where("index = 10"), ["0007"]) == 1
    assert history.load_history(store, records, ["none"]) == 0
    rows = {(r["batch_id"], r["index"]) for r in store.read("bronze_history").collect()}
    assert store.read("bronze_history").count() == 601 and len(rows) == 601
    assert {i for b, i in rows if b == "0007"} == {10} and {i for b, i in rows if b is None} == {0, 1}


def test_stored_tables_are_shuffled_in_small_tasks(spark):
    from touchline.operators.dedup import keep_first
    from touchline.sources.tables import stage

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = spark.range(200_000).selectExpr("id", "sha2(string(id), 512) AS text")
        stored = stage(keep_first(rows, ["text"], [rows.id]), "small-tasks")
        assert len(stored.inputFiles()) > 1 and stored.count() == 200_000
        assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
