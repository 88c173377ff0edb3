import datetime as dt
import gzip
import json
import shutil

from pitchside.jobs import archive
from pitchside.jobs.compact import compact_minute_stats
from pitchside.operators.archiving import summarize_replay
from pitchside.sources.archive import PollArchive
from tests.builders import (
    MATCH_ID,
    after_kick_off,
    make_event,
    make_poll,
    make_snapshot,
)
from tests.compare import collect_file_errors, rows


def make_timestamped_snapshot(minute, **fields):
    return make_snapshot(
        minute, request_timestamp=after_kick_off(minute).timestamp() + 0.25, **fields
    )


def test_archive_strips_account_fields_adds_timestamps_and_sorts_by_fetch_time(
    spark, make_data, tmp_path
):
    account_fields = {"subscription": {"plan": "Basic"}, "timezone": "UTC"}
    unknown_fields = {"note": "12", "rate_limit": {"calls_left": 5}, "gone": None}
    match = {
        "id": MATCH_ID,
        "timezone": "kept",
        "name": 'Café "}" \U0001f3c6',
        "odds": [1.5, None],
    }
    indented_body = json.dumps(
        {**account_fields, "data": match, **unknown_fields}, indent=2
    )
    # Synthetic responses; the third is intentionally truncated.
    polls = [
        make_poll(1, body=indented_body, fetched_at=after_kick_off(9.01)),
        make_poll(2, [match, {}]),
        make_poll(3, body='{"data": {"id"'),
        make_poll(4, status=503, reason=None),
        make_poll(5, match, fetched_at=after_kick_off(300)),
    ]
    poll_archive = PollArchive(spark, str(tmp_path))
    archive.archive_polls(make_data(poll_response=polls[:4] * 2).polls(), poll_archive)
    archive.archive_polls(make_data(poll_response=polls).polls(), poll_archive)

    def read_documents(fetch_date):
        files = sorted(tmp_path.glob(f"fetch_date={fetch_date}/*/*/part-*"))
        lines = b"".join(
            gzip.decompress(file.read_bytes()) for file in files
        ).splitlines()
        return [json.loads(line)["document"] for line in lines]

    def make_timestamp_field(minutes):
        return {"request_timestamp": after_kick_off(minutes).timestamp()}

    assert read_documents("2025-06-07") == [
        {"data": [match | make_timestamp_field(2), make_timestamp_field(2)]},
        '{"data": {"id"',
        {
            "error": True,
            "status": 503,
            "reason": None,
            "timestamp": after_kick_off(4).timestamp(),
        },
        {"data": match | make_timestamp_field(9.01), **unknown_fields},
    ]
    assert read_documents("2025-06-08") == [{"data": match | make_timestamp_field(300)}]
    assert rows(poll_archive.read(first_day=dt.date(2025, 6, 8)), "poll_id") == [(5,)]


def test_replay_handles_all_response_layouts_and_is_idempotent(
    spark, make_data, tmp_path
):
    # Synthetic files; the last two are intentionally invalid.
    files = {
        "one.json": json.dumps({"data": make_timestamped_snapshot(1)}, indent=4),
        "older/many.json": "\n"
        + json.dumps(
            [
                {
                    "data": [
                        make_timestamped_snapshot(2),
                        make_timestamped_snapshot(2, id=5),
                    ]
                },
                {"data": make_timestamped_snapshot(3, events=[make_event(1)])},
            ],
            indent=2,
        ),
        "cut.json": json.dumps(
            [
                {"data": make_timestamped_snapshot(4)},
                {"data": make_timestamped_snapshot(5)},
            ]
        )[:-9],
        "failed.json": json.dumps({"error": True, "status": 404}),
    }
    (tmp_path / "older").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    data = make_data()
    store = data.store_copy()

    snapshots_df = archive.replay_snapshots(spark, str(tmp_path), store.root)
    quarter_second = dt.timedelta(seconds=0.25)
    assert rows(snapshots_df, "fetched_at", "position", "match_id") == [
        (after_kick_off(1) + quarter_second, 1, MATCH_ID),
        (after_kick_off(2) + quarter_second, 1, MATCH_ID),
        (after_kick_off(2) + quarter_second, 2, 5),
        (after_kick_off(3) + quarter_second, 1, MATCH_ID),
    ]
    first_ts, second_ts, third_ts = (
        int(after_kick_off(minute).timestamp()) for minute in (1, 2, 3)
    )
    assert rows(summarize_replay(snapshots_df)) == [
        (5, 1, 1, 0, 0, 2, second_ts, second_ts),
        (MATCH_ID, 3, 3, 0, 1, 3, first_ts, third_ts),
    ]
    for expected_counts in ([(0, 0), (3, 1)], [(0, 0), (0, 0)]):
        summary_df = archive.replay_into_store(str(tmp_path), data.type_sheet(), store)
        assert rows(summary_df, "stats_added", "events_added") == expected_counts
    unreadable_files = rows(archive.unreadable_files_table(spark, store.root).read())
    assert [(path.rpartition("/")[2], reason) for path, reason in unreadable_files] == [
        ("cut.json", "bad_json"),
        ("failed.json", "no_data"),
    ]


def test_response_files_are_fully_parsed_or_reported_as_unreadable(spark, tmp_path):
    body_1, body_2, body_3, body_4, rejected_body = (
        json.dumps({"data": make_timestamped_snapshot(n)}, indent=1)
        for n in range(1, 6)
    )
    # Synthetic files; all but the first two are intentionally corrupted.
    files = {
        "in_a_row.json": f"\ufeff{body_1}{body_2}\n[{body_3}] []\n".encode(),
        "packed.json.gz": gzip.compress(body_4.encode()),
        "junk.json": f"{rejected_body}\nand junk".encode(),
        "blank.json": b" \n",
        "bytes.json": rejected_body.encode().replace(b"ticking", b"tick\xffing"),
        "half.json.gz": gzip.compress(rejected_body.encode())[:40],
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)

    snapshots_df = archive.replay_snapshots(
        spark, str(tmp_path / "files"), str(tmp_path)
    )
    assert rows(snapshots_df, "match_minute") == [(1,), (2,), (3,), (4,)]
    assert collect_file_errors(
        archive.unreadable_files_table(spark, str(tmp_path))
    ) == [
        ("blank.json", "bad_json"),
        ("bytes.json", "bad_json"),
        ("half.json.gz", "cut_off"),
        ("junk.json", "bad_json"),
    ]


def test_restore_quarantines_corrupt_gzip_files_and_loads_valid_files(
    spark, make_data, tmp_path
):
    data = make_data(
        poll_response=[make_poll(1, make_snapshot(5)), make_poll(2, make_snapshot(6))]
    )
    store = data.store_copy()
    poll_archive = PollArchive(spark, str(tmp_path / "an archive"))
    archive.archive_polls(data.polls(), poll_archive)
    (valid_file,) = tmp_path.glob("*/*/*/*/part-*.gz")
    # Simulate corruption: one truncated file and one with an invalid checksum.
    content = valid_file.read_bytes()
    valid_file.with_name("half.gz").write_bytes(content[: len(content) // 2])
    valid_file.with_name("wrong.gz").write_bytes(content[:-8] + bytes(8))

    summary_df = archive.restore_store(poll_archive.read(), data.type_sheet(), store)
    assert rows(summary_df, "stats_restored") == [(2,)]
    unreadable_files = archive.unreadable_files_table(spark, store.root)
    assert collect_file_errors(unreadable_files) == [
        ("half.gz", "cut_off"),
        ("wrong.gz", "corrupt"),
    ]
