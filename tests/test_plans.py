"""Plan shape: pruned scans, no cartesian products, no Python evaluation in the table jobs."""

import pytest

from touchline.plans import gold, insights, quality, reports, silver
from touchline.sources.feeds import Feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cleaned_events(spark, root):
    return silver.silver_events(Feeds(spark, root).events)


def player_summary(spark, root):
    return gold.gold_player_summary(cleaned_events(spark, root))


def match_summary(spark, root):
    return gold.gold_match_summary(silver.silver_matches(Feeds(spark, root).matches), cleaned_events(spark, root))


def rejected_events(spark, root):
    return quality.quarantine_events(Feeds(spark, root).events)[1]


JOBS = [
    cleaned_events, player_summary, match_summary,
    reports.standings_from_feeds, reports.report_totals_from_feeds, reports.team_sheets_from_feeds,
    quality.quality_report_from_feeds, rejected_events,
    insights.outcome_drivers_from_feeds, insights.frame_coverage_from_feeds, insights.team_form_from_feeds,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_scan_reads_only_needed_leaves(spark, sf01):
    df = gold.team_match_stats_from_feeds(spark, sf01)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "event_feed" in line][0]
    assert "ReadSchema" in scan
    read = scan.split("ReadSchema:")[1]
    assert "pass" not in read and "location" not in read and "player" not in read
    assert "type:struct<name:string>" in read and "team:struct<id:bigint>" in read


def test_filters_reach_the_scan(spark, sf01):
    plan = _plan(silver.silver_matches(Feeds(spark, sf01).matches))
    assert "PushedFilters: [IsNotNull(match_id)]" in plan


def _hot_copies(spark):
    """A third of the rows are copies of one id, spread over every input split."""
    from pyspark.sql import functions as F

    base = spark.range(0, 30000, numPartitions=8)
    return base.select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("e"), F.col("id").cast("string")))
        .alias("event_id"),
        F.format_string("landing/2024%04d/events/1.json", F.col("id") % 1000).alias("source_path"),
        F.col("id").alias("event_index"),
    )


def test_hot_copy_group_is_cut_down_before_the_shuffle(spark):
    from touchline.operators.dedup import keep_latest_source

    df = keep_latest_source(_hot_copies(spark), ["event_id"], tiebreak=["event_index"])
    assert "WindowGroupLimit" in _plan(df)
    hot = df.where("event_id = 'hot'").collect()
    assert len(hot) == 1 and hot[0]["source_path"] == "landing/20240999/events/1.json"
    assert df.count() == 20000 + 1


def test_hot_copy_group_in_quarantine_keeps_exactly_one(spark):
    from pyspark.sql import functions as F

    from touchline.operators.quarantine import mark_duplicates

    marked = mark_duplicates(_hot_copies(spark), ["event_id"], F.col("event_id").isNotNull(),
                             ["source_path", "event_index"])
    hot = marked.where("event_id = 'hot'").groupBy("_duplicate").count().collect()
    assert {r["_duplicate"]: r["count"] for r in hot} == {False: 1, True: 9999}
    assert "Window" not in _plan(marked.where("event_id = 'hot'"))
