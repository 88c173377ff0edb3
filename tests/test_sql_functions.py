import re

import pytest

from pitchside.operators.momentum import compute_match_momentum
from pitchside.operators.questions import query_matches_at_minute
from pitchside.operators.timeline import match_timeline
from pitchside.plans.matches import sql_momentum_by_score
from tests.builders import AWAY, GOAL, HOME, MATCH_ID, make_stats_row
from tests.compare import rows
from tests.scans import collect_scans


@pytest.fixture
def data(make_data):
    """Return data with one home attack per minute and goals in minutes 6 (home) and 7 (away)."""
    stats = [
        make_stats_row(n, n, attacks_home=n, shots_away=4 * (n > 7))
        for n in range(1, 9)
    ]
    return make_data(
        football_match=[(MATCH_ID, HOME, AWAY), (101, HOME, HOME), (102, AWAY, HOME)],
        match_minute_stats=[*stats, make_stats_row(9, 1, match_id=101)],
        match_event=[(1, 6, GOAL, HOME), (2, 7, GOAL, AWAY)],
        player=[(7, "Okafor")],
        player_match_event=[(1, 7, None, 1), (2, 7, None, 2)],
    )


def test_lateral_joins_aggregate_momentum_by_score_state(spark, data):
    assert rows(sql_momentum_by_score(spark, data.path)) == [
        (MATCH_ID, "home_ahead", 1, 6, 1, 0, 5.0),
        (MATCH_ID, "level", 7, 1, 2, 1, (4 + 5 - 3) / 3),
    ]


@pytest.mark.parametrize(
    "call",
    [
        "{}(:id)",
        "(SELECT * FROM football_match WHERE match_id = :id) m, LATERAL {}(m.match_id)",
    ],
)
def test_table_function_returns_all_columns_and_pushes_down_match_filter(data, call):
    store = data.store()
    unfiltered_dfs = {
        "match_timeline": match_timeline(store),
        "Match_Momentum": compute_match_momentum(store["match_minute_stats"]),
    }
    for name, full_df in unfiltered_dfs.items():
        match_df = store.sql(
            f"SELECT it.* FROM {call.format(name)} it", {"id": MATCH_ID}
        )
        filters = [
            scan.filters for scan in collect_scans(match_df, "match_minute_stats")
        ]
        assert filters and all(
            re.search(r"match_id#\d+L = 100", text) for text in filters
        )
        assert (match_df.columns, rows(match_df)) == (
            full_df.columns,
            rows(full_df.filter(f"match_id = {MATCH_ID}")),
        )


def test_table_function_handles_unknown_null_and_string_ids(data):
    for match_id, count in [(404, 0), (None, 0), ("100", 2)]:
        assert (
            data.store().sql("SELECT * FROM running_score(?)", [match_id]).count()
            == count
        )


def test_query_matches_at_minute_returns_all_three_statuses(data):
    labels = ["6 | Goal | Okafor | Harbour", "7 | Goal | Okafor | Uplands"]
    assert rows(query_matches_at_minute(data.store(), 6, ["Attacks"])) == [
        (MATCH_ID, "attacks", "Harbour", "Uplands", "ok", 1, 0, 5, 6, 0, labels),
        (101, "attacks", "Harbour", "Harbour", "no_such_minute", *[None] * 6),
        (102, "attacks", "Uplands", "Harbour", "not_started", *[None] * 6),
    ]
