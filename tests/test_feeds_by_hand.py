"""Check queries over landed API responses against hand-computed results. All responses are synthetic."""

import pytest

from pitchside.plans import fixtures, polls
from tests import builders as b
from tests.builders import (
    AWAY,
    HOME,
    MATCH_ID,
    after_kick_off,
    make_event,
    make_poll,
    make_snapshot,
    make_statistic,
)
from tests.compare import rows


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Return a query runner over a feed with out-of-order polls and revised events.

    Poll 2 was fetched before poll 1. Goal 1 is corrected, goal 2 is retracted and goal 4 arrives late.
    """
    stats = [
        make_statistic(b.SHOTS, "home", 2.5),
        make_statistic(b.THROW_INS, "away", None),
    ]
    stats += [make_statistic(b.SHOTS, "Home", 1), make_statistic(None, "home", 1)]
    corrected = make_event(1, player_id=8, player_name="Brandt")
    retracted = make_event(2, minute=15, extra_minute=1)
    unknown_type = make_event(3, type_id=999)
    sin_bin = make_event(None, type_id=b.SIN_BIN, participant_id=None)
    late_events = [
        make_event(4, participant_id=AWAY),
        make_event(5, type_id=16),
        make_event(6, type_id=19),
    ]
    landed_polls = [
        make_poll(
            1,
            make_snapshot(20, events=[corrected, retracted]),
            fetched_at=after_kick_off(2.5),
        ),
        make_poll(
            2,
            make_snapshot(
                11, statistics=stats, events=[unknown_type, make_event(1), sin_bin]
            ),
        ),
        make_poll(3, make_snapshot(periods=[]), fetched_at=after_kick_off(-1)),
        make_poll(
            180,
            make_snapshot(90, 2, result_info="Draw", events=[corrected, *late_events]),
        ),
    ]
    away_first = b.make_fixture()["participants"][::-1]
    rescheduled = b.make_fixture(
        starting_at="2025-06-07 18:29:30", participants=away_first
    )
    pages = [
        b.make_fixture_page(
            1,
            b.make_fixture(),
            b.make_fixture(101, starting_at="2025-06-07T21:00:00+02:00"),
        ),
        b.make_fixture_page(
            2,
            rescheduled,
            b.make_fixture(participants=[], without="name"),
            b.make_fixture(102),
        ),
        b.make_fixture_page(3, b.make_fixture(), status=500),
    ]
    folder = b.write_tables(
        tmp_path_factory.mktemp("feed"),
        **b.make_single_match_tables()
        | dict(
            poll_response=landed_polls * 2,
            service_response=pages * 2,
            football_match=[
                (MATCH_ID, 1, 2, after_kick_off(0)),
                (101, 1, 2, after_kick_off(0)),
                (102, 1, 2),
            ],
            match_minute_stats=[b.make_stats_row(1, 1)],
            match_event=[(6, 1, 19, HOME)],
        ),
    )
    return lambda query: rows(query(spark, folder))


def test_flatten_fixtures_preserves_team_order(feed):
    home = (1, "Listed 1", "T1", "1.png", "home")
    away = (2, "Listed 2", "T2", "2.png", "away")
    flattened = feed(fixtures.flatten_fixtures)
    expected_keys = [(1, 1, 100), (1, 2, 101), (2, 1, 100), (2, 2, 100), (2, 3, 102)]
    assert [row[:3] for row in flattened] == expected_keys
    assert flattened[2][3:] == (
        10,
        20,
        "Harbour vs Uplands",
        "2025-06-07 18:29:30",
        *away,
        *home,
    )
    assert flattened[3][3:] == (10, 20, None, "2025-06-07 19:00:00", *[None] * 10)


def test_rescheduled_matches_require_a_different_utc_start_time(feed):
    assert feed(fixtures.rescheduled_matches) == [
        (MATCH_ID, 2, after_kick_off(0), after_kick_off(-30.5), -30),
        (102, 2, None, after_kick_off(0), None),
    ]


def test_statistic_name_requires_type_code_and_valid_side(feed):
    assert feed(polls.snapshot_statistics) == [
        (2, 1, 1, MATCH_ID, 1, 11, b.SHOTS, "shots_total_home", 2.5),
        (2, 1, 2, MATCH_ID, 1, 11, b.THROW_INS, "throwins_away", None),
        (2, 1, 3, MATCH_ID, 1, 11, b.SHOTS, None, 1.0),
        (2, 1, 4, MATCH_ID, 1, 11, None, None, 1.0),
    ]


def test_events_with_known_types_keep_original_array_position(feed):
    events = feed(polls.snapshot_events)
    assert [row[0] for row in events] == [1, 1, 2, 2, 180, 180, 180, 180]
    assert events[2:4] == [
        (2, 1, 2, 1, MATCH_ID, HOME, 14, "goal", 12, 7, "Okafor", None, None),
        (
            2,
            1,
            3,
            None,
            MATCH_ID,
            None,
            b.SIN_BIN,
            "sin_bin",
            12,
            7,
            "Okafor",
            None,
            None,
        ),
    ]


def test_first_seen_events_use_earliest_fetch_time(feed):
    assert feed(polls.first_seen_events) == [
        (1, 2, MATCH_ID, 1, 11, HOME, 14, "goal", 12, 7, "Okafor", None, None, 2),
        (2, 1, MATCH_ID, 1, 20, HOME, 14, "goal", 15, 7, "Okafor", None, None, 1),
    ]


def test_match_window_end_is_inclusive(feed):
    assert feed(polls.polls_in_match_window) == [
        (MATCH_ID, after_kick_off(0), after_kick_off(180), 1, 3, 0, 2)
    ]


def test_events_never_live_excludes_stored_events(feed):
    assert feed(polls.events_never_live) == [
        (4, 180, MATCH_ID, AWAY, "goal", 12, "Okafor", True),
        (5, 180, MATCH_ID, HOME, "penalty", 12, "Okafor", True),
    ]


def test_reporting_delay_includes_extra_minutes_and_can_be_negative(feed):
    assert feed(polls.event_reporting_delay) == [("goal", 2, 1, 1.5, 4)]


def test_audit_reports_unstored_event_and_statistic_types(feed):
    assert feed(polls.unstored_type_audit) == [
        ("events", b.SIN_BIN, True, "sin_bin", 1, 1, after_kick_off(2)),
        ("events", 999, False, None, 1, 1, after_kick_off(2)),
        ("statistics", -1, False, None, 1, 1, after_kick_off(2)),
        ("statistics", b.THROW_INS, True, "throwins", 1, 1, after_kick_off(2)),
    ]


def test_reconciliation_detects_retracted_missed_and_uncounted_goals(feed):
    assert feed(polls.score_reconciliation) == [(MATCH_ID, 2, 2, 1, 1, 1, False)]
