import json
import random

import pyarrow as pa
from pitchside.jobs import archive
from pitchside.sources.archive import PollArchive
from tests.builders import (
    CORNERS,
    CORNERS_AGAIN,
    SHOTS,
    make_event,
    make_poll,
    make_snapshot,
    make_statistic,
)
from tests.compare import rows

EDGE_CASE_VALUES = [
    None,
    0,
    7,
    0.1,
    0.5,
    -0.5,
    2.5,
    0.49999999999999994,
    1e16,
    -1e16,
    2.0**63,
    1e308,
    -1e308,
]


def make_random_snapshot(rng):
    """Build a synthetic snapshot with duplicate, missing, fractional and very large statistics."""
    codes = [SHOTS, CORNERS, CORNERS_AGAIN, 1, None]
    sides = ["home", "away", "HOME", None]
    entries = [
        make_statistic(*map(rng.choice, (codes, sides, EDGE_CASE_VALUES)))
        for _ in range(25)
    ]
    statistics = rng.sample([*entries, None, {}, {"data": None}], rng.randrange(28))
    events = rng.choice(
        [None, [], [make_event(1, player_name='É "}"'), None, make_event(None)]]
    )
    return make_snapshot(
        statistics=rng.choice([statistics, statistics, None]), events=events
    )


def test_restore_stages_polls_once_without_raw_documents(
    spark, make_data, tmp_path, monkeypatch
):
    data = make_data(
        poll_response=[
            make_poll(1, make_snapshot()),
            make_poll(2, [make_snapshot(2), make_snapshot(3)]),
        ]
    )
    poll_archive = PollArchive(spark, str(tmp_path))
    original_staged = archive.staged
    staged_columns = []
    archive.archive_polls(data.polls(), poll_archive)
    monkeypatch.setattr(
        archive,
        "staged",
        lambda *args: staged_columns.append(args[1].columns) or original_staged(*args),
    )
    summary_df = archive.restore_store(
        poll_archive.read(), data.type_sheet(), data.store_copy()
    )
    assert rows(summary_df, "stats_restored") == [(3,)]
    assert [
        "document" in columns or "body" in columns for columns in staged_columns
    ] == [False]
    duplicated_df = poll_archive.read().union(poll_archive.read())
    duplicated_summary_df = archive.restore_store(
        duplicated_df, data.type_sheet(), data.store_copy()
    )
    assert rows(duplicated_summary_df) == rows(summary_df)
