"""Tests for season queries on a synthetic league, checked against hand-computed results.

Team 1 comes from behind to beat team 2 by 2-1 (match 1) and draws the return 0-0 (match 2, no
date). Team 3 also beats team 2 by 2-1 (match 3) and draws 0-0 with it (match 4). Match 5 is team 1
against itself, match 6 has not started, and team 3 wins away at team 1 (match 7, no competition).
"""

import pytest

from pitchside.plans import seasons
from tests.builders import (
    after_kick_off,
    make_single_match_tables,
    make_stats_row,
    write_tables,
)
from tests.compare import rows


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    matches = [
        (1, 2, after_kick_off(0)),
        (2, 1, None),
        (3, 2, after_kick_off(0)),
        (2, 3, after_kick_off(9)),
        (1, 1, after_kick_off(9)),
    ]
    matches += [(1, 3, after_kick_off(20)), (1, 3, after_kick_off(30))]
    data_dir = write_tables(
        tmp_path_factory.mktemp("league"),
        **make_single_match_tables()
        | dict(
            team=[(1, "Harbour"), (2, "Uplands"), (3, "Harbour")],
            football_match=[
                (match_id, *fields) for match_id, fields in enumerate(matches, 1)
            ],
            match_assignment=[
                (n, match, 10, 20) for n, match in enumerate([1, 1, 2, 3, 4, 5, 6])
            ],
            match_minute_stats=[
                make_stats_row(11, 10, match_id=1, shots_home=1, shots_away=1),
                make_stats_row(12, 50, 2, match_id=1, shots_home=5, shots_away=2),
                make_stats_row(13, 91, 2, match_id=1, shots_home=9),
                make_stats_row(21, 10, match_id=2, shots_home=4, shots_away=2),
                make_stats_row(22, 10, None, match_id=2, shots_home=50, shots_away=50),
                make_stats_row(31, 10, match_id=3, shots_home=3),
                make_stats_row(32, None, match_id=3),
                make_stats_row(41, 10, match_id=4),
                make_stats_row(51, 10, match_id=5, shots_home=2, shots_away=2),
                make_stats_row(71, 15, match_id=7),
            ],
            # Event 4 is a penalty, event 5 a goal without a player, and event 11 a booking.
            match_event=[(1, 11, 14, 2), (2, 12, 14, 1), (3, 13, 14, 1), (4, 21, 16, 1)]
            + [
                (5, 21, 14, 2),
                (6, 31, 14, 3),
                (7, 31, 14, 2),
                (8, 32, 14, 3),
                (9, 51, 14, 1),
            ]
            + [(10, 71, 14, 3), (11, 41, 19, 2)],
            player=[(7, "Okafor"), (8, "Brandt"), (9, "Okafor")],
            # Goal 3 was initially credited to player 9, then corrected to player 7.
            player_match_event=[
                (1, 8, None, 1),
                (2, 7, 9, 2),
                (3, 9, 8, 3),
                (4, 7, None, 3),
            ]
            + [
                (5, 7, 8, 4),
                (6, 9, None, 6),
                (7, 8, None, 7),
                (8, 9, None, 8),
                (9, 7, None, 9),
            ]
            + [(10, 9, None, 10), (11, 8, None, 11)],
        ),
    )
    return lambda query: rows(query(spark, data_dir))


def test_league_table_gives_tied_teams_same_rank(league):
    assert league(seasons.league_table) == [
        (10, 20, 1, 2, 1, 1, 0, 2, 1, 4, 1),
        (10, 20, 2, 4, 0, 2, 2, 2, 4, 2, 3),
        (10, 20, 3, 2, 1, 1, 0, 2, 1, 4, 1),
    ]


def test_team_form_skips_undated_matches_and_spans_competitions(league):
    assert league(seasons.team_form) == [
        (1, 1, after_kick_off(0), "W", "W", 3, 1),
        (1, 7, after_kick_off(30), "L", "WL", 3, 0),
        (2, 1, after_kick_off(0), "L", "L", 0, 0),
        (2, 3, after_kick_off(0), "L", "LL", 0, 0),
        (2, 4, after_kick_off(9), "D", "LLD", 1, 1),
        (3, 3, after_kick_off(0), "W", "W", 3, 1),
        (3, 4, after_kick_off(9), "D", "WD", 4, 2),
        (3, 7, after_kick_off(30), "W", "WDW", 7, 3),
    ]


def test_head_to_head_treats_undated_match_as_oldest(league):
    assert league(seasons.head_to_head) == [
        (1, 2, 2, 1, 1, 0, 2, 1, 1),
        (1, 3, 1, 0, 0, 1, 0, 1, 7),
        (2, 3, 2, 0, 1, 1, 1, 2, 4),
    ]


def test_season_stats_use_last_complete_row_per_match(league):
    assert league(seasons.team_season_stats) == [
        (20, 1, "shots", 2, 3.5, 3.0),
        (20, 2, "shots", 2, 3.0, 3.5),
    ]


def test_comeback_reports_minute_winner_took_final_lead(league):
    assert league(seasons.comeback_matches) == [(1, 1, 2, 1, 1, 91)]


def test_top_scorers_apply_corrections_and_break_ties_by_id(league):
    assert league(seasons.top_scorers) == [
        (10, 20, 7, "Okafor", 3, 1),
        (10, 20, 8, "Brandt", 2, 2),
        (10, 20, 9, "Okafor", 2, 3),
    ]


def test_player_totals_count_assists_only_for_goal_events(league):
    assert league(seasons.player_season_totals) == [
        (20, 7, 3, 1, 0, 0, 0, 3),
        (20, 8, 2, 0, 0, 1, 0, 3),
        (20, 9, 2, 0, 1, 0, 0, 2),
    ]


def test_goal_timing_total_includes_matches_without_competition(league):
    assert league(seasons.goal_timing_profile) == [
        (-1, "0-15", 5, 4, 5 / 8),
        (-1, "46-60", 1, 1, 1 / 8),
        (-1, "91+", 1, 1, 1 / 8),
        (-1, "all", 8, 4, 1.0),
        (-1, "unknown", 1, 1, 1 / 8),
        (10, "0-15", 4, 3, 4 / 7),
        (10, "46-60", 1, 1, 1 / 7),
        (10, "91+", 1, 1, 1 / 7),
        (10, "all", 7, 3, 1.0),
        (10, "unknown", 1, 1, 1 / 7),
    ]


def test_percentiles_skip_rows_with_null_home_or_away_value(league):
    assert league(seasons.stat_percentiles_by_minute) == [
        (10, "shots", 3, 2, 4, 6),
        (50, "shots", 1, 7, 7, 7),
    ]
