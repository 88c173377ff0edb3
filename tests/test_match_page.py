import pytest
from pitchside.operators import catalog
from pitchside.plans import match_page
from pitchside.plans.definitions import load_definition
from pitchside.schemas import home_away_columns
from tests.builders import AWAY, HOME, make_stats_row
from tests.compare import rows

# Running totals of attacks, dangerous attacks and shots, home and away, at minutes 1 to 7.
TOTALS = [
    (1, 0, 0, 0, 0, 0),
    (3, 1, 1, 0, 0, 0),
    (4, 1, 1, 0, 1, 0),
    (6, 2, 2, 1, 1, 0),
    (7, 4, 2, 1, 2, 0),
    (9, 6, 3, 2, 2, 1),
    (9, 10, 3, 5, 2, 3),
]
COLUMNS = home_away_columns(["attacks", "danger_attacks", "shots"])
OPENING_STATS_ROWS = [
    make_stats_row(n, n, **dict(zip(COLUMNS, row)))
    for n, row in enumerate(TOTALS, start=1)
]


def series(df, statistic, column):
    return dict(rows(df.filter(f"statistic = '{statistic}'"), "match_minute", column))


def test_momentum_requires_five_rows(spark, make_data):
    momentum_df = match_page.match_momentum(
        spark, make_data(match_minute_stats=OPENING_STATS_ROWS).path
    )
    assert [row[2:] for row in rows(momentum_df)] == [
        *[(None, None, None, 0, 0)] * 4,
        (14, 7, 7, 7, 0),
        (17, 14, 3, 3, 0),
        (12, 28, -16, 0, -16),
    ]


def test_radar_shares_for_consecutive_opening_minutes(spark, make_data):
    radar_df = match_page.radar_shares(
        spark, make_data(match_minute_stats=OPENING_STATS_ROWS).path
    )
    attacks = [0, 66.6667, 75, 71.4286, 60, 57.1429, 44.4444]
    shots = [0, 0, 0, 0, 0, 16.6667, 42.8571]
    assert list(series(radar_df, "attacks", "home_share").values()) == pytest.approx(
        attacks, abs=1e-4
    )
    assert list(series(radar_df, "shots", "away_share").values()) == pytest.approx(
        shots, abs=1e-4
    )


def test_minute_zero_has_null_share_but_serves_as_baseline(spark, make_data):
    data = make_data(match_minute_stats=[make_stats_row(0, 0), *OPENING_STATS_ROWS])
    shares = series(match_page.radar_shares(spark, data.path), "attacks", "home_share")
    assert (shares[0], shares[5]) == (None, pytest.approx(63.6364, abs=1e-4))


def test_missing_minute_makes_early_shares_and_next_delta_null(spark, make_data):
    folder = make_data(
        match_minute_stats=OPENING_STATS_ROWS[:2] + OPENING_STATS_ROWS[3:]
    ).path
    shares = series(match_page.radar_shares(spark, folder), "attacks", "home_share")
    assert [minute for minute, share in shares.items() if share is None] == [4, 5, 6, 7]
    deltas = series(
        match_page.minute_comparison(spark, folder), "attacks", "home_change"
    )
    assert deltas == {1: None, 2: 2, 4: None, 5: 1, 6: 2, 7: 0}


def test_timeline_merges_halves_and_scores_only_credited_goals(spark, make_data):
    data = make_data(
        match_minute_stats=[
            make_stats_row(1, 44, shots_home=3),
            make_stats_row(2, 45, shots_home=4),
            make_stats_row(3, 46, shots_home=5),
            make_stats_row(4, 46, half=2, shots_home=6),
            make_stats_row(5, 47, half=2),
        ],
        match_event=[
            (1, 2, 14, HOME),
            (2, 3, 16, HOME),
            (3, 4, 14, AWAY),
            (4, 5, 15, AWAY),
            (5, 5, 14, HOME),
        ],
        player_match_event=[*((n, 7, None, n) for n in (1, 2, 3, 4)), (5, 8, None, 1)],
    )
    columns = ["match_minute", "half", "shots_home", "goal", "penalty", "owngoal"]
    timeline_df = match_page.match_timeline(spark, data.path)
    assert rows(timeline_df, *columns, "home_score", "away_score") == [
        (44, 1, 3, 0, 0, 0, 0, 0),
        (45, 1, 4, 1, 0, 0, 1, 0),
        (46, 1, 5, 1, 1, 0, 1, 1),
        (47, 2, 0, 0, 0, 1, 1, 1),
    ]
    for minute, expected in ((45, [("1 - 0",)]), (48, [])):
        scoreboard_df = match_page.scoreboard_at_minute(spark, data.path, minute)
        assert rows(scoreboard_df, "score_label") == expected
