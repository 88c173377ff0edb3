"""Schedule reconciliation tests. Each step restarts the query to verify that join state is recovered."""

import pytest
from pyspark.sql.functions import lit

from pitchside.streaming.attendance import ScheduleReconciliation
from pitchside.streaming.heartbeat import with_heartbeat
from tests.builders import (
    MATCH_ID,
    after_kick_off,
    make_fixture,
    make_fixture_page,
    make_poll,
)
from tests.compare import rows
from tests.landing import run_and_count_state_rows

LANES = 2


@pytest.fixture
def job(spark, tmp_path):
    return ScheduleReconciliation(
        spark, str(tmp_path / "out"), grace_minutes=5, lanes=LANES
    )


@pytest.fixture
def state_after(job, landing):
    def run_step(polls=(), responses=()):
        landing.land(polls, responses)
        return run_and_count_state_rows(
            job, job.joined(landing.polls(), landing.responses())
        )

    return run_step


def test_join_handles_either_arrival_order_and_reports_unmatched_rows(job, state_after):
    assert state_after([make_poll(-1), make_poll(0), make_poll(2, match_id=None)]) == 3
    page = make_fixture_page(1, make_fixture(), make_fixture(7))
    assert state_after(responses=[page]) == 3 + 2 * LANES
    assert rows(job.pairs.read()) == [(0, MATCH_ID, after_kick_off(0))]
    assert rows(job.current().filter("poll_id IS NULL"), "match_id", "outcome") == [
        (7, "pending")
    ]

    assert (
        state_after(
            [
                make_poll(180, status=503),
                make_poll(180, status=503),
                make_poll(181),
                make_poll(400),
            ]
        )
        == 1
    )
    assert rows(job.pairs.read()) == [
        (0, MATCH_ID, after_kick_off(0)),
        (180, MATCH_ID, after_kick_off(0)),
    ]
    assert rows(job.missed.read(), "match_id", "window_end") == [
        (7, after_kick_off(180))
    ]
    assert rows(job.unscheduled.read(), "poll_id") == [(-1,), (2,), (181,)]
    assert rows(job.polls.read().filter("late_poll")) == []
    assert rows(job.current(), "poll_id", "match_id", "outcome") == [
        (-1, MATCH_ID, "unscheduled"),
        (0, MATCH_ID, "polled"),
        (2, None, "unscheduled"),
        (180, MATCH_ID, "polled"),
        (181, MATCH_ID, "unscheduled"),
        (400, MATCH_ID, "unscheduled"),
        (None, 7, "missed"),
    ]


def test_rows_behind_watermark_are_flagged_late_and_still_reconciled(job, state_after):
    page = make_fixture_page(5, make_fixture(), make_fixture(7))
    state_after([make_poll(10), make_poll(-30), make_poll(200, match_id=9)], [page])

    assert (
        state_after([make_poll(20, match_id=7), make_poll(130, match_id=8)], [page])
        == 1
    )
    assert rows(job.polls.read().filter("late_poll"), "poll_id") == [(20,), (130,)]

    earlier_page = make_fixture_page(
        4, make_fixture(starting_at="2025-06-07 16:00:00"), make_fixture(6)
    )
    open_window_page = make_fixture_page(
        6, make_fixture(8, starting_at="2025-06-07 21:00:00")
    )
    assert state_after(responses=[earlier_page, open_window_page]) == 1 + LANES
    assert rows(job.missed.read(), "match_id") == [(6,), (7,)]
    assert rows(job.current(), "poll_id", "match_id", "window_start", "outcome") == [
        (-30, MATCH_ID, after_kick_off(-180), "polled"),
        (10, MATCH_ID, None, "unscheduled"),
        (20, 7, after_kick_off(0), "polled"),
        (130, 8, after_kick_off(120), "polled"),
        (200, 9, None, "unscheduled"),
        (None, 6, after_kick_off(0), "missed"),
    ]


def test_heartbeat_reports_missed_schedule_and_late_poll_updates_outcome(job, landing):
    def run_with_heartbeat(minute, polls=(), responses=()):
        landing.land(polls, responses)
        polls_df = with_heartbeat(landing.polls(), 0, lit(after_kick_off(minute)))
        return run_and_count_state_rows(job, job.joined(polls_df, landing.responses()))

    assert (
        run_with_heartbeat(184, responses=[make_fixture_page(1, make_fixture())])
        == LANES
    )
    assert rows(job.missed.read()) == []
    assert run_with_heartbeat(186) == 0
    assert rows(job.missed.read(), "match_id", "window_end") == [
        (MATCH_ID, after_kick_off(180))
    ]
    assert rows(job.current(), "poll_id", "outcome") == [(None, "missed")]

    assert run_with_heartbeat(187, [make_poll(30)]) == 0
    assert rows(job.current(), "poll_id", "outcome") == [(30, "polled")]
    assert rows(job.unscheduled.read()) == []
