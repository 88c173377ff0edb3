import datetime as dt
import gzip
from unittest.mock import Mock

import pytest

from pitchside.jobs.archive import archive_polls
from pitchside.jobs.mend import ArchiveRepairer
from pitchside.operators import digests
from pitchside.sources.archive import ArchiveDay, PollArchive
from tests.builders import MATCH_ID, make_poll, make_snapshot
from tests.compare import collect_file_errors, rows

DAYS = [dt.date(2025, 6, day) for day in (7, 8, 9)]
# Synthetic responses; two are intentionally invalid.
LANDED_POLLS = [
    *(make_poll(n, make_snapshot(n)) for n in (1, 2, 3, 4, 5, 300, 1800)),
    make_poll(6, status=503, match_id=None),
    make_poll(7, body='{"cut\né', match_id=7),
    make_poll(8, body=None, match_id=8),
]


def list_archive_files(folder, day):
    return sorted(folder.glob(f"archive/fetch_date={day}/*/*/part-*.gz"))


def read_gzip_lines(file):
    return gzip.decompress(file.read_bytes()).splitlines(True)


def overwrite(file, content):
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_repair_restores_corrupt_partitions_even_after_failed_run(
    spark, make_data, tmp_path
):
    polls_df = make_data(poll_response=LANDED_POLLS + LANDED_POLLS[:2]).polls()
    archive = PollArchive(spark, str(tmp_path / "archive"))
    archive_polls(polls_df, archive)
    (first_file,), (second_file,), (third_file,) = (
        list_archive_files(tmp_path, day) for day in DAYS
    )
    original_lines = [read_gzip_lines(first_file), read_gzip_lines(second_file)]

    # Simulate corruption: truncated, duplicated and modified records, plus a truncated gzip file.
    lines = {
        int(line[len('{"poll_id":') : line.index(b",")]): line
        for line in original_lines[0]
    }
    lines[1] = lines[1][:30] + b"\n"
    lines[2] *= 3
    lines[3] = lines[3].replace(b'"ticking": true', b'"ticking": false')
    overwrite(first_file, gzip.compress(b"".join(lines.values())))
    overwrite(second_file, second_file.read_bytes()[:-20])

    job = ArchiveRepairer(archive, str(tmp_path / "check"))
    original_rewrite = ArchiveDay.rewrite
    landed_df = polls_df.filter("poll_id <> 4")

    def fail_unless_first_day(day, records):
        if not day.writes.path.endswith(str(DAYS[0])):
            raise OSError("stopped on purpose")
        original_rewrite(day, records)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(ArchiveDay, "rewrite", fail_unless_first_day)
        job.run(landed_df)
    assert rows(job.run(landed_df)) == [(4, MATCH_ID, DAYS[0], "unexpected", 1)]
    assert rows(job.check.unreadable.read()) == []
    assert rows(job.mended.read(), "poll_id", "finding") == [
        (1, "missing"),
        (2, "doubled"),
        (3, "altered"),
        (300, "missing"),
    ]
    assert dict(collect_file_errors(job.replaced)) == {
        first_file.name: "bad_record",
        second_file.name: "cut_off",
    }

    archive_polls(polls_df, archive)
    assert rows(job.run(polls_df)) == []
    assert [len(list_archive_files(tmp_path, day)) for day in DAYS] == [2, 2, 1]
    assert [
        read_gzip_lines(list_archive_files(tmp_path, day)[-1]) for day in DAYS[:2]
    ] == original_lines
    assert list_archive_files(tmp_path, DAYS[2]) == [third_file]


def test_poll_digests_are_computed_once_for_both_checks(
    spark, make_data, tmp_path, monkeypatch
):
    polls_df = make_data(poll_response=LANDED_POLLS[:3]).polls()
    archive = PollArchive(spark, str(tmp_path / "archive"))
    archive_polls(polls_df.filter("poll_id <> 2"), archive)
    monkeypatch.setattr(digests, "archive_records", Mock(wraps=digests.archive_records))
    job = ArchiveRepairer(archive, str(tmp_path / "check"))
    assert rows(job.run(polls_df)) == []
    assert rows(job.mended.read(), "poll_id", "finding") == [(2, "missing")]
    assert digests.archive_records.call_count == 1
