"""On dirty tables (nulls, copies, repeated keys) every job runs and its key stays unique."""

import pytest

from touchline.plans import gold, insights, models, quality, reports, silver
from touchline.sources import landing

KEYED = [
    (silver.silver_matches_from_feeds, ["match_id"]),
    (silver.silver_events_from_feeds, ["event_id"]),
    (silver.silver_lineups_from_feeds, ["match_id", "team_id", "player_id"]),
    (silver.silver_teams_from_feeds, ["team_id"]),
    (gold.gold_team_summary_from_feeds, ["team_id", "team_name"]),
    (gold.gold_player_summary_from_feeds, ["player_id", "player_name", "team_id", "team_name"]),
    (gold.team_match_stats_from_feeds, ["match_id", "team_id"]),
    (gold.gold_match_summary_from_feeds, ["match_id"]),
    (reports.standings_from_feeds, ["position"]),
    (reports.scorer_ranking_from_feeds, ["position"]),
    (reports.team_sheets_from_feeds, ["position"]),
    (reports.event_type_ranking_from_feeds, ["event_type_name"]),
    (reports.match_timeline_from_feeds, ["match_date"]),
    (quality.source_profile_from_feeds, ["competition_id", "season_id"]),
    (quality.season_check_from_feeds, ["competition_id", "season_id"]),
    (landing.landing_manifest_from_feeds, ["destination"]),
    (landing.landing_gaps_from_feeds, ["match_id", "feed"]),
    (insights.chance_quality_from_feeds, ["team_id"]),
    (insights.per_90_from_feeds, ["player_id"]),
    (insights.player_minutes_from_feeds, ["match_id", "team_id", "player_id"]),
    (insights.pitch_zones_from_feeds, ["team_id", "event_type_name", "zone_x", "zone_y"]),
    (insights.season_standings_from_feeds, ["competition_id", "season_id", "team_id"]),
    (insights.head_to_head_from_feeds, ["team_a", "team_b"]),
    (insights.team_form_from_feeds, ["team_id"]),
    (insights.possession_share_from_feeds, ["match_id", "team_id"]),
    (insights.xg_timeline_from_feeds, ["match_id", "team_id", "minute"]),
    (insights.pass_network_from_feeds, ["match_id", "team_id", "passer_id", "recipient_id"]),
    (insights.card_summary_from_feeds, ["player_id", "team_id", "card_type"]),
    (insights.referee_summary_from_feeds, ["referee_id"]),
    (insights.player_name_variants_from_feeds, ["player_id"]),
    (insights.frame_coverage_from_feeds, ["match_id"]),
    (insights.pressure_success_from_feeds, ["team_id"]),
    (insights.match_momentum_from_feeds, ["match_id", "interval"]),
    (insights.set_piece_share_from_feeds, ["team_id"]),
    (models.pass_influence_rank_from_feeds, ["season_id", "team_id", "player_id"]),
]


@pytest.mark.parametrize("job,keys", KEYED, ids=[k[0].__name__ for k in KEYED])
def test_key_unique_on_dirty_tables(spark, odd, job, keys):
    df = job(spark, odd)
    rows = df.select(*keys).collect()
    assert len(rows) == len(set(tuple(r) for r in rows))


def test_possession_shares_sum_to_one(spark, odd):
    from pyspark.sql import functions as F

    sums = insights.possession_share_from_feeds(spark, odd).groupBy("match_id").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_wins_equal_losses_and_goals_balance(spark, odd):
    from pyspark.sql import functions as F

    t = gold.gold_team_summary_from_feeds(spark, odd).agg(
        F.sum("wins"), F.sum("losses"), F.sum("goals_for"), F.sum("goals_against"), F.sum("matches_played")
    ).first()
    assert t[0] == t[1] and t[2] == t[3]
    matches = silver.silver_matches_from_feeds(spark, odd).count()
    assert t[4] <= 2 * matches
