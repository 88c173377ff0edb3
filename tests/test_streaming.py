"""Streaming tests with out-of-order and duplicate rows across batches, restarts and crashes.

Each stream's output table must match its SQL definition run over the full input as one batch.
"""

import pytest
from pitchside.plans.definitions import load_definition
from pitchside.sources.landing import stream_polls, stream_responses
from pitchside.streaming.match_state import MatchState
from pitchside.streaming.momentum import LiveMomentum
from tests.builders import DANGER, make_poll, make_snapshot, make_statistic, write_table
from tests.compare import rows


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_live_momentum_tolerates_out_of_range_counter(spark, make_data, out):
    counts = [0, 0, 0, 0, 2, 1e300]
    snapshots = [
        make_snapshot(n, statistics=[make_statistic(DANGER, "home", v)])
        for n, v in enumerate(counts)
    ]
    data = make_data(
        poll_response=[make_poll(n, snapshot) for n, snapshot in enumerate(snapshots)]
    )
    job = LiveMomentum(spark, out, data.type_sheet())
    job.catch_up(data.poll_stream())
    assert rows(job.curves.read(), "match_minute", "momentum")[4:] == [
        (4, 6),
        (5, None),
    ]


def test_running_stream_processes_new_poll_files(spark, out, tmp_path):
    landing_dir = tmp_path / "polls"
    landing_dir.mkdir()
    job = MatchState(spark, out)
    query = job.start(stream_polls(spark, str(landing_dir)), every="100 milliseconds")
    steps = [
        ({"periods": []}, "not_started"),
        ({}, "live"),
        ({"result_info": "Draw"}, "finished"),
        ({}, "finished"),
    ]
    try:
        for poll_id, (fields, expected_state) in enumerate(steps):
            staged_file = tmp_path / "arriving.parquet"
            write_table(
                staged_file,
                "poll_response",
                [make_poll(poll_id, make_snapshot(**fields))],
            )
            staged_file.rename(landing_dir / f"{poll_id}.parquet")
            query.processAllAvailable()
            assert rows(job.states.read(), "state") == [(expected_state,)]
    finally:
        query.stop()
