"""Check queries over stored matches against hand-computed results. All data is synthetic."""

import pytest

from pitchside.plans import match_page, matches
from tests.builders import (
    AWAY,
    HOME,
    MATCH_ID,
    after_kick_off,
    make_single_match_tables,
    make_stats_row,
    write_tables,
)
from tests.compare import rows


@pytest.fixture(scope="module")
def patchy(spark, tmp_path_factory):
    """Return a query runner over matches with data quality issues.

    Match 100 has missing and duplicate minutes, 101 has the same home and away team, and 102 and
    103 have no stats yet.
    """
    folder = write_tables(
        tmp_path_factory.mktemp("patchy"),
        **make_single_match_tables()
        | dict(
            competition=[(10, "Cup"), (11, "Cup"), (12, "cup")],
            season=[(20, "2024"), (21, "2025")],
            football_match=[
                (100, 1, 2, after_kick_off(0)),
                (101, 1, 1),
                (102, 1, 2),
                (103, 2, 1, after_kick_off(5)),
            ],
            match_assignment=[(1, 100, 10, 20), (2, 102, 10, 20), (3, 102, 11, 20)]
            + [(4, 103, 11, 20), (5, 103, 12, 21)],
            match_minute_stats=[
                make_stats_row(1, 2, shots_home=3),
                make_stats_row(2, 2, shots_home=4),
                make_stats_row(3, 5),
                make_stats_row(4, 5, 2, shots_home=2, shots_away=1),
                make_stats_row(5, 9, 2, shots_home=6, shots_away=1),
                make_stats_row(6, None, 2, shots_home=0),
                make_stats_row(7, -1, match_id=101),
            ],
            match_event=[(1, 3, 14, 1), (2, 4, 14, 2), (3, 5, 14, None), (4, 6, 14, 1)]
            + [(5, 5, None, 1), (6, 5, 14, 1), (7, 7, 14, 1), (8, 1, 15, 1)],
            player=[(7, "Okafor"), (8, "Brandt")],
            player_match_event=[(n, 7, None, n) for n in (1, 2, 3, 4, 5, 7, 8)]
            + [(9, 8, 7, 1)],
        ),
    )
    return lambda query: query(spark, folder)


@pytest.fixture(scope="module")
def swinging(spark, tmp_path_factory):
    """Return a query runner over a match whose momentum shifts from home to away.

    Home attacks once per minute through minute 10; away attacks three times per minute from minute 11.
    Momentum is 4 at minute 5, 5 through minute 10, and then 1, -3, -7, -11, -15 and -15.
    """
    stats = [
        make_stats_row(n, n, attacks_home=min(n, 10), attacks_away=3 * max(n - 10, 0))
        for n in range(1, 17)
    ]
    events = [(1, 1, 14, HOME), (2, 5, 14, HOME), (3, 9, 14, AWAY), (4, 14, 14, AWAY)]
    events.append((5, 9, 19, HOME))
    folder = write_tables(
        tmp_path_factory.mktemp("swinging"),
        **make_single_match_tables(),
        match_minute_stats=stats,
        match_event=events,
        player=[(7, "Okafor")],
        player_match_event=[(n, 7, None, n) for n in range(1, 6)],
    )
    return lambda query: rows(query(spark, folder))


def test_match_info_preserves_nulls_and_same_team_on_both_sides(patchy):
    harbour = (1, "Harbour", "HAR", "harbour.png")
    uplands = (2, "Uplands", None, None)
    assert rows(patchy(matches.match_info))[:2] == [
        (100, after_kick_off(0), *harbour, *uplands),
        (101, None, *harbour, *harbour),
    ]


def test_facets_merge_identical_names(patchy):
    assert rows(patchy(matches.match_facets)) == [
        ("2024", "Cup", "Harbour - Uplands", 2, 1, 1, 2),
        ("2024", "Cup", "Uplands - Harbour", 2, 1, 2, 1),
        ("2025", "cup", "Uplands - Harbour", 1, 1, 1, 1),
    ]


def test_upcoming_fixtures_board_sorts_null_dates_last(patchy):
    assert rows(patchy(matches.upcoming_fixtures_board)) == [
        ("Cup", 102, 2, 2, None, "Harbour vs Uplands"),
        ("Cup", 103, 2, 1, after_kick_off(5), "Uplands vs Harbour"),
        ("cup", 103, 1, 1, after_kick_off(5), "Uplands vs Harbour"),
    ]


def test_match_events_require_type_and_return_one_row_per_player_link(patchy):
    assert rows(patchy(matches.match_events)) == [
        (1, 7, 100, 3, 5, 14, "goal", 1, "Okafor"),
        (1, 8, 100, 3, 5, 14, "goal", 1, "Brandt"),
        (2, 7, 100, 4, 5, 14, "goal", 2, "Okafor"),
        (3, 7, 100, 5, 9, 14, "goal", None, "Okafor"),
        (4, 7, 100, 6, None, 14, "goal", 1, "Okafor"),
        (7, 7, 101, 7, -1, 14, "goal", 1, "Okafor"),
        (8, 7, 100, 1, 2, 15, "owngoal", 1, "Okafor"),
    ]


def test_counter_regression_is_detected_across_null_value(patchy):
    assert rows(patchy(matches.counter_regressions)) == [
        (100, 2, 5, "shots_home", 4, 2)
    ]


def test_timeline_coverage(patchy):
    assert rows(patchy(matches.timeline_coverage)) == [
        (100, 6, 1, 1, 2, 9, 5, 3),
        (101, 1, 1, 0, None, None, 0, 0),
    ]


def test_running_score_merges_halves_and_credits_both_sides_for_same_team(patchy):
    assert rows(patchy(match_page.running_score)) == [
        (100, 5, 1, 1, 1, 1),
        (100, 9, 0, 0, 1, 1),
        (101, -1, 1, 1, 1, 1),
    ]


def test_stat_deltas_treat_mid_match_null_as_zero(patchy):
    deltas = rows(
        patchy(match_page.stat_deltas), "match_id", "match_minute", "shots_home_change"
    )
    assert deltas == [(100, 2, 0), (100, 5, -3), (100, 9, 6), (101, -1, 0)]


def test_momentum_before_goals_flags_goals_against_run_of_play(swinging):
    assert swinging(match_page.momentum_before_goals) == [
        (1, MATCH_ID, HOME, 1, None, None, None),
        (2, MATCH_ID, HOME, 5, 4, None, None),
        (3, MATCH_ID, AWAY, 9, 8, -5, True),
        (4, MATCH_ID, AWAY, 14, 13, 7, False),
    ]


def test_momentum_spells(swinging):
    assert swinging(match_page.momentum_spells) == [
        (MATCH_ID, 5, 11, "home", 7, 5, 1),
        (MATCH_ID, 12, 16, "away", 5, 15, 1),
    ]


def test_event_impact_requires_momentum_before_and_after_event(swinging):
    assert swinging(match_page.event_impact) == [
        ("goal", 2, 0.0, 1.0, 1.0),
        ("yellowcard", 1, 1.0, 0.0, 0.0),
    ]
