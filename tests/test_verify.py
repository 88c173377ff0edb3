import datetime as dt
import gzip

import pytest

from pitchside.jobs.archive import archive_polls
from pitchside.jobs.verify import ArchiveCheck
from pitchside.sources.archive import PollArchive
from tests.builders import MATCH_ID, make_poll, make_snapshot
from tests.compare import collect_file_errors, rows

DAY = dt.date(2025, 6, 7)
NEXT_DAY = dt.date(2025, 6, 8)
# Synthetic poll responses; two are intentionally invalid.
LANDED_POLLS = [
    *(make_poll(n, make_snapshot(n)) for n in range(1, 6)),
    make_poll(6, status=503, match_id=None),
    make_poll(7, body='{"cut\né', match_id=7),
    make_poll(8, body=None, match_id=8),
    make_poll(300, make_snapshot()),
]


@pytest.fixture
def polls(make_data):
    return make_data(poll_response=LANDED_POLLS + LANDED_POLLS[:2]).polls()


@pytest.fixture
def check(spark, tmp_path):
    return ArchiveCheck(spark, str(tmp_path / "check"))


def read_archived_lines(archive_dir):
    files = archive_dir.glob("*/*/*/part-*.gz")
    lines = {
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines(True)
    }
    return {int(line[len('{"poll_id":') : line.index(b",")]): line for line in lines}


def test_intact_archive_digests_are_independent_of_file_layout(
    spark, polls, check, tmp_path
):
    archive = PollArchive(spark, str(tmp_path / "archive"))
    archive_polls(polls.filter("poll_id > 3"), archive)
    archive_polls(polls, archive)
    archive.day(DAY).close()
    paths_before = sorted(tmp_path.glob("archive/**/*"))
    assert rows(check.run(archive.path, polls)) == rows(check.unreadable.read()) == []
    assert sorted(tmp_path.glob("archive/**/*")) == paths_before
    daily_digests = rows(check.days.read())
    assert [(day, count, differs) for day, count, *_, differs in daily_digests] == [
        (DAY, 8, False),
        (NEXT_DAY, 1, False),
    ]

    (tmp_path / "flat").mkdir()
    lines = sorted(read_archived_lines(tmp_path / "archive").values(), reverse=True)
    (tmp_path / "flat/all.json").write_bytes(b"".join(lines))
    assert rows(check.run(str(tmp_path / "flat"), polls)) == []
    assert rows(check.days.read()) == daily_digests


def test_reports_each_type_of_archive_corruption(spark, polls, check, tmp_path):
    archive_polls(polls, PollArchive(spark, str(tmp_path / "archive")))
    lines = read_archived_lines(tmp_path / "archive")
    # Simulate archive corruption.
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged/cut.gz").write_bytes(gzip.compress(lines.pop(1))[:-20])
    (tmp_path / "damaged/torn.json").write_bytes(lines.pop(6)[:30])
    lines[2] *= 3
    lines[3] = lines[3].replace(b'"ticking": true', b'"ticking": false')
    lines[7] += lines[7].replace(b'"match_id":7', b'"match_id":9')
    (tmp_path / "damaged/rest.json").write_bytes(b"".join(lines.values()))

    assert rows(check.run(str(tmp_path / "damaged"), polls.filter("poll_id <> 4"))) == [
        (1, MATCH_ID, DAY, "missing", 0),
        (2, MATCH_ID, DAY, "doubled", 3),
        (3, MATCH_ID, DAY, "altered", 1),
        (4, MATCH_ID, DAY, "unexpected", 1),
        (6, None, DAY, "missing", 0),
        (7, 7, DAY, "doubled", 2),
    ]
    assert rows(check.days.read(), "fetch_date", "differs") == [
        (DAY, True),
        (NEXT_DAY, False),
    ]
    assert rows(check.matches.read().filter("differs"), "match_id") == [
        (9,),
        (MATCH_ID,),
        (None,),
    ]
    assert collect_file_errors(check.unreadable) == [
        ("cut.gz", "cut_off"),
        ("torn.json", "bad_record"),
    ]
