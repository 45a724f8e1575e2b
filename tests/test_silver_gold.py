"""Cleaned and summary tables against the SQL of their expected results, on the sample feeds."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.plans import gold, silver

AUDIT = ("_processed_at", "_created_at", "_gold_created_at", "_ingested_at")

CASES = [
    (silver.silver_matches_from_feeds, silver.SILVER_MATCHES_SQL),
    (silver.silver_events_from_feeds, silver.SILVER_EVENTS_SQL),
    (silver.silver_lineups_from_feeds, silver.SILVER_LINEUPS_SQL),
    (silver.silver_teams_from_feeds, silver.SILVER_TEAMS_SQL),
    (gold.team_results_from_feeds, gold.TEAM_RESULTS_SQL),
    (gold.gold_team_summary_from_feeds, gold.GOLD_TEAM_SUMMARY_SQL),
    (gold.gold_player_summary_from_feeds, gold.GOLD_PLAYER_SUMMARY_SQL),
    (gold.player_summary_with_shootouts_from_feeds, gold.PLAYER_SUMMARY_WITH_SHOOTOUTS_SQL),
    (gold.team_match_stats_from_feeds, gold.TEAM_MATCH_STATS_SQL),
    (gold.gold_match_summary_from_feeds, gold.GOLD_MATCH_SUMMARY_SQL),
]


KEYS = {
    "silver_matches_from_feeds": ["match_id"],
    "silver_events_from_feeds": ["event_id"],
    "silver_lineups_from_feeds": ["match_id", "team_id", "player_id"],
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    n = assert_same(job(spark, sf01), duck_for(sf01), sql, ignore=AUDIT)
    assert n > 0


ODD_EXACT = CASES[:6]


@pytest.mark.parametrize("job,sql", ODD_EXACT, ids=[c[0].__name__ for c in ODD_EXACT])
def test_odd_rows(spark, odd, job, sql):
    """Nulls, copies and repeated keys: copies that differ at the same path may
    resolve either way, so deduplicated tables are compared on their keys."""
    df = job(spark, odd)
    keys = KEYS.get(job.__name__)
    if keys:
        df = df.select(*keys)
        sql = f"SELECT {', '.join(keys)} FROM ({sql})"
    assert_same(df, duck_for(odd), sql, ignore=AUDIT)


def test_odd_event_summaries_are_consistent(spark, odd):
    """On dirty input the player and team-match figures add up to the cleaned events."""
    events = silver.silver_events_from_feeds(spark, odd)
    players = gold.gold_player_summary_from_feeds(spark, odd)
    with_player = events.where("player_id IS NOT NULL").count()
    assert players.agg({"total_events": "sum"}).first()[0] == with_player
    keys = ["player_id", "player_name", "team_id", "team_name"]
    assert players.select(*keys).distinct().count() == players.count()
    stats = gold.team_match_stats_from_feeds(spark, odd)
    in_play = events.where("team_id IS NOT NULL AND period <= 4 AND event_type_name = 'Pass'").count()
    assert stats.agg({"passes": "sum"}).first()[0] == in_play
