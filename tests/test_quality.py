"""Quality checks and quarantine against the SQL of their expected results, plus hand-built cases."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.plans import quality as q

CASES = [
    (q.quality_report_from_feeds, q.QUALITY_REPORT_SQL),
    (q.distinct_key_counts_from_feeds, q.DISTINCT_KEY_COUNTS_SQL),
    (q.attributed_goals_from_feeds, q.ATTRIBUTED_GOALS_SQL),
    (q.season_check_from_feeds, q.SEASON_CHECK_SQL),
    (q.source_profile_from_feeds, q.SOURCE_PROFILE_SQL),
    (q.team_names_from_feeds, q.TEAM_NAMES_SQL),
    (q.quarantine_events_from_feeds, q.QUARANTINE_EVENTS_SQL),
    (q.quarantine_matches_from_feeds, q.QUARANTINE_MATCHES_SQL),
    (q.table_counts_from_feeds, q.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck_for(sf01), sql)


def test_quarantine_law(spark, odd):
    """Valid plus rejected rows equal the input; valid rows are the cleaned events."""
    from touchline.plans.silver import silver_events
    from touchline.sources.feeds import Feeds

    records = Feeds(spark, odd).events
    valid, rejected = q.quarantine_events(records)
    assert valid.count() + rejected.count() == records.count()
    assert valid.count() == silver_events(records).count()
    mvalid, mrejected = q.quarantine_matches(Feeds(spark, odd).matches)
    assert mvalid.count() + mrejected.count() == Feeds(spark, odd).matches.count()


def test_season_check_single_pair(spark, sf01):
    from touchline.sources.feeds import Feeds

    comps = Feeds(spark, sf01).competitions
    row = comps.select("competition_id", "season_id").first()
    out = q.season_check(comps, row[0], row[1]).first()
    assert out["listings"] >= 1
    missing = q.season_check(comps, -1, -1).first()
    assert missing["listings"] == 0 and missing["passed"] is False and missing["competition_name"] is None


def test_checks_count_keys_in_small_tasks(spark):
    """A session with one shuffle partition does not hold all distinct keys in one task."""
    from pyspark.sql import functions as F

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    tasks = spark.sparkContext.accumulator(0)

    def counted(batches):
        tasks.add(1)
        yield from batches

    try:
        keys = spark.range(0, 200_000, 1, 4).selectExpr("sha2(string(id % 150000), 512) AS key")
        # What follows the grouping runs once for each task that groups keys.
        groups = keys.groupBy("key").count().mapInPandas(counted, "key string, count long")
        n = F.count(F.lit(1)) - F.count_distinct("key")
        report = q.check_report([(groups, [q._check("t", "duplicate_ids", n, 0, "equals")])])
        assert [tuple(r) for r in report.collect()] == [("t", "duplicate_ids", 0, 0, "equals", True)]
        assert tasks.value > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
