"""Report queries against the SQL of their expected results, positions included."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from touchline.plans import reports as r

CASES = [
    (r.standings_from_feeds, r.STANDINGS_SQL),
    (r.scorer_ranking_from_feeds, r.SCORER_RANKING_SQL),
    (r.top_scorers_from_feeds, r.TOP_SCORERS_SQL),
    (r.match_schedule_from_feeds, r.MATCH_SCHEDULE_SQL),
    (r.results_list_from_feeds, r.RESULTS_LIST_SQL),
    (r.team_sheets_from_feeds, r.TEAM_SHEETS_SQL),
    (r.team_list_from_feeds, r.TEAM_LIST_SQL),
    (r.event_type_ranking_from_feeds, r.EVENT_TYPE_RANKING_SQL),
    (r.goals_by_team_from_feeds, r.GOALS_BY_TEAM_SQL),
    (r.report_totals_from_feeds, r.REPORT_TOTALS_SQL),
    (r.match_timeline_from_feeds, r.MATCH_TIMELINE_SQL),
    (r.stage_report_from_feeds, r.STAGE_REPORT_SQL),
    (r.match_detail_from_feeds, r.MATCH_DETAIL_SQL),
    (r.team_players_from_feeds, r.TEAM_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    n = assert_same(job(spark, sf01), duck_for(sf01), sql)
    assert n > 0
