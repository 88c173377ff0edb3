"""Each step restarts both queries to verify that timers persist across restarts."""

import datetime as dt
import time

import pytest
from pyspark.sql.functions import lit

from pitchside.streaming.heartbeat import with_heartbeat
from pitchside.streaming.watch_expiry import WatchExpiry
from tests.builders import MATCH_ID, after_kick_off, make_poll, make_snapshot
from tests.compare import rows
from tests.landing import run_and_count_state_rows

TICK = dt.timedelta(microseconds=1)


@pytest.fixture
def job(make_data, tmp_path):
    return WatchExpiry(make_data().store_copy(), str(tmp_path / "out"), prefix="cup")


@pytest.fixture
def timers_after(job, landing):
    def process_polls(*polls):
        landing.land(polls)
        job.ledger.catch_up(landing.polls())
        return run_and_count_state_rows(job.timers, job.ledger.notices())

    return process_polls


def make_failed_poll(poll_id, fetched_at):
    return make_poll(poll_id, status=503, match_id=None, fetched_at=fetched_at)


def test_idle_match_expires_once_and_late_result_corrects_status(job, timers_after):
    assert (
        timers_after(
            make_poll(1, make_snapshot()), make_failed_poll(2, after_kick_off(180))
        )
        == 1
    )
    assert rows(job.current()) == [
        (MATCH_ID, after_kick_off(180), "watching", None, "live", 0, 0)
    ]

    assert timers_after(make_failed_poll(3, after_kick_off(180) + TICK)) == 0
    assert rows(job.current()) == [
        (MATCH_ID, after_kick_off(180), "expired", after_kick_off(180), "live", 0, 1)
    ]

    result_poll = make_poll(110, make_snapshot(result_info="Draw"))
    overdue_poll = make_poll(181, make_snapshot())
    assert timers_after(result_poll, overdue_poll, overdue_poll) == 0
    assert rows(job.current()) == [
        (
            MATCH_ID,
            after_kick_off(180),
            "finished",
            after_kick_off(110),
            "finished",
            1,
            1,
        )
    ]
    assert rows(job.timers.signals.read()) == [
        (MATCH_ID, "cup-100", "expired", after_kick_off(180))
    ]


def test_polls_behind_the_watermark_still_set_and_update_timers(job, timers_after):
    assert (
        timers_after(
            make_poll(100, make_snapshot(id=7)),
            make_failed_poll(101, after_kick_off(200)),
        )
        == 1
    )
    late_polls = [
        make_poll(30, make_snapshot(id=7)),
        make_poll(40, make_snapshot(id=8)),
        make_poll(5, make_snapshot()),
    ]
    assert timers_after(*late_polls) == 2
    assert (
        timers_after(make_poll(215, make_snapshot(id=7, result_info="Too late"))) == 1
    )
    assert rows(job.current()) == [
        (7, after_kick_off(210), "expired", after_kick_off(210), "live", 1, 1),
        (8, after_kick_off(220), "watching", None, "live", 0, 0),
        (MATCH_ID, after_kick_off(180), "expired", after_kick_off(180), "live", 0, 1),
    ]


def test_running_queries_detect_and_expire_new_match(spark, job, landing):
    queries = job.start(landing.polls(), every="100 milliseconds")
    try:
        new_match_df = spark.createDataFrame(
            [(7, after_kick_off(-60))], "match_id bigint, match_date timestamp"
        )
        job.ledger.store.table("football_match").append(new_match_df)
        landing.land(
            [
                make_poll(1, make_snapshot(id=7)),
                make_failed_poll(2, after_kick_off(121)),
            ]
        )
        for query in queries:
            query.processAllAvailable()
        assert rows(job.timers.signals.read()) == [
            (7, "cup-7", "expired", after_kick_off(120))
        ]
    finally:
        for query in queries:
            query.stop()


def test_heartbeat_expires_idle_watch_only_after_backlog_is_processed(job, landing):
    def collect_signals_at(now, *polls):
        landing.land(polls)
        job.catch_up(with_heartbeat(landing.polls(), 5, lit(now)))
        return rows(job.timers.signals.read(), "match_id", "reason", "as_of")

    assert (
        collect_signals_at(
            after_kick_off(185),
            make_poll(1, make_snapshot()),
            make_poll(60, make_snapshot(id=7)),
        )
        == []
    )
    assert collect_signals_at(after_kick_off(185) + TICK) == [
        (MATCH_ID, "expired", after_kick_off(180))
    ]
    assert collect_signals_at(
        after_kick_off(900), make_poll(230, make_snapshot(id=7, result_info="Draw"))
    ) == [
        (7, "finished", after_kick_off(230)),
        (MATCH_ID, "expired", after_kick_off(180)),
    ]


def test_running_queries_expire_watch_by_wall_clock_time(job, landing):
    landing.land([make_poll(1, make_snapshot())])
    queries = job.start(with_heartbeat(landing.polls()), every="500 milliseconds")
    try:
        deadline = time.monotonic() + 120
        while not job.timers.signals.writes.current() and time.monotonic() < deadline:
            assert not any(query.awaitTermination(1) for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert rows(job.timers.signals.read()) == [
        (MATCH_ID, "cup-100", "expired", after_kick_off(180))
    ]
