"""Analytical queries against the SQL of their expected results; approximate ones within their error bounds."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.plans import insights as i

CASES = [
    (i.chance_quality_from_feeds, i.CHANCE_QUALITY_SQL),
    (i.conversion_from_feeds, i.CONVERSION_SQL),
    (i.player_minutes_from_feeds, i.PLAYER_MINUTES_SQL),
    (i.per_90_from_feeds, i.PER_90_SQL),
    (i.outcome_drivers_from_feeds, i.OUTCOME_DRIVERS_SQL),
    (i.pitch_zones_from_feeds, i.PITCH_ZONES_SQL),
    (i.season_standings_from_feeds, i.SEASON_STANDINGS_SQL),
    (i.head_to_head_from_feeds, i.HEAD_TO_HEAD_SQL),
    (i.team_form_from_feeds, i.TEAM_FORM_SQL),
    (i.possession_share_from_feeds, i.POSSESSION_SHARE_SQL),
    (i.xg_timeline_from_feeds, i.XG_TIMELINE_SQL),
    (i.pass_network_from_feeds, i.PASS_NETWORK_SQL),
    (i.goal_timing_from_feeds, i.GOAL_TIMING_SQL),
    (i.card_summary_from_feeds, i.CARD_SUMMARY_SQL),
    (i.referee_summary_from_feeds, i.REFEREE_SUMMARY_SQL),
    (i.home_advantage_from_feeds, i.HOME_ADVANTAGE_SQL),
    (i.player_season_summary_from_feeds, i.PLAYER_SEASON_SUMMARY_SQL),
    (i.player_name_variants_from_feeds, i.PLAYER_NAME_VARIANTS_SQL),
    (i.xg_calibration_from_feeds, i.XG_CALIBRATION_SQL),
    (i.frame_coverage_from_feeds, i.FRAME_COVERAGE_SQL),
    (i.pressure_success_from_feeds, i.PRESSURE_SUCCESS_SQL),
    (i.match_momentum_from_feeds, i.MATCH_MOMENTUM_SQL),
    (i.set_piece_share_from_feeds, i.SET_PIECE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck_for(sf01), sql, tol=1e-6)


def test_approx_distinct_players_within_bound(spark, sf01):
    est = {(r[0], r[1]): r for r in i.approx_distinct_players_from_feeds(spark, sf01).collect()}
    exact = duck_for(sf01).sql(f"""
        SELECT m.competition_id, m.season_id, count(DISTINCT e.player_id), count(*)
        FROM ({i.SILVER_EVENTS_SQL}) e JOIN ({i.SILVER_MATCHES_SQL}) m ON e.match_id = m.match_id
        WHERE e.player_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(est) == len(exact)
    for c, s, n, events in exact:
        row = est[(c, s)]
        assert abs(row["players_estimate"] - n) <= 0.05 * n
        assert row["events"] == events


def test_approx_quantiles_rank_bound(spark, sf01):
    got = {r["competition_id"]: r for r in i.approx_xg_quantiles_from_feeds(spark, sf01).collect()}
    values = duck_for(sf01).sql(f"""
        SELECT m.competition_id, list_sort(list(e.shot_xg))
        FROM ({i.SILVER_EVENTS_SQL}) e JOIN ({i.SILVER_MATCHES_SQL}) m ON e.match_id = m.match_id
        WHERE e.event_type_name = 'Shot' AND e.shot_xg IS NOT NULL AND coalesce(e.period <= 4, false)
        GROUP BY ALL""").fetchall()
    assert len(got) == len(values)
    for comp, xs in values:
        row = got[comp]
        n = len(xs)
        assert row["shots"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks, f"{name} is not a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_pressure_success_across_slice_edges(spark):
    """Recoveries just after a slice boundary still count for pressures just before it."""
    from touchline.plans.insights import pressure_success

    # made-up events: (team, period, minute, second, type)
    rows = [
        (1, 1, 9, 57, "Pressure"), (1, 1, 10, 1, "Ball Recovery"),   # crosses the 10:00 edge: success
        (1, 1, 19, 50, "Pressure"), (1, 1, 20, 0, "Ball Recovery"),  # 10 s later: failure
        (1, 2, 0, 0, "Pressure"), (2, 2, 0, 3, "Ball Recovery"),     # other team recovers: failure
        (2, 1, 30, 0, "Ball Recovery"), (2, 1, 30, 0, "Pressure"),   # same second: success
    ]
    df = spark.createDataFrame(
        [(7, t, p, m, s, e) for t, p, m, s, e in rows],
        "match_id bigint, team_id bigint, period int, minute int, second int, event_type_name string",
    )
    for slice_seconds in (600, 5, 3600):
        got = {r["team_id"]: (r["pressures"], r["successful"])
               for r in pressure_success(df, 5, max(slice_seconds, 5)).collect()}
        assert got == {1: (3, 1), 2: (1, 1)}
