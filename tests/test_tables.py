from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from pitchside.core import folders, scratch
from pitchside.sources import tables
from pitchside.sources.store import MatchStore
from pitchside.sources.tables import KeyedTable, Table
from pitchside.sources.writes import WriteLog
from tests.compare import rows

SCHEMA = "id bigint, name string"


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_unwritten_table_reads_as_empty_with_schema(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "none"), SCHEMA).read()
    assert (empty_df.dtypes, rows(empty_df)) == (
        [("id", "bigint"), ("name", "string")],
        [],
    )


def test_append_matches_columns_by_name_and_rounds_to_integers(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, shots smallint, name string")
    records = [(3.0, 1, "x"), (2.5, 2, "x"), (float("nan"), 3, "x")]
    table.append(spark.createDataFrame(records, "shots double, id int, other string"))
    assert rows(table.read()) == [(1, 3, None), (2, 3, None), (3, None, None)]


def test_insert_absent_skips_existing_keys(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, base=frame((1, "base")))
    assert rows(table.insert_absent(frame((1, "a"), (2, "a")), ["id"])) == [(2, "a")]
    assert rows(table.insert_absent(frame((1, "b"), (2, "b")), ["id"])) == []
    assert rows(table.insert_absent(frame((2, "a"), (2, "c")), ["id", "name"])) == [
        (2, "c")
    ]
    assert rows(table.read()) == [(1, "base"), (2, "a"), (2, "c")]
    assert len(table.writes.current()) == 2


def test_merges_batch_exceeding_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 10)
    store = MatchStore(spark, str(tmp_path))
    for start, end in ((0, 60), (30, 100)):
        batch_df = spark.range(start, end).toDF("match_id")
        new_df = store.absent_numbered(
            "match_assignment", batch_df, ["match_id"], ["match_id"]
        )
        store.add(match_assignment=new_df)
    assignments = rows(store["match_assignment"], "match_assignment_id", "match_id")
    assert assignments == list(enumerate(range(100), start=1))


def test_read_ignores_uncommitted_writes(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame((1, "kept")))
    no_marker_opts = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    frame((2, "torn")).write.options(**no_marker_opts).parquet(
        str(tmp_path / "0000000/000000002-0")
    )
    table.insert_absent(frame((2, "again")), ["id"])
    assert rows(table.read()) == [(1, "kept"), (2, "again")]


def test_rewrite_preserves_snapshot_for_existing_reader(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, base=frame((1, "base")))
    table.append(frame((2, "old")))
    snapshot_df = table.read()
    table.rewrite(frame((3, "new")))
    assert rows(table.read()) == [(3, "new")]
    assert rows(snapshot_df) == [(1, "base"), (2, "old")]


def test_keyed_table_replaces_all_rows_for_key(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id")
    table.rewrite(frame((1, "a"), (1, "b"), (2, "a"), (3, "a")))
    table.replace(frame((1, "c"), (4, "c")))
    table.replace(frame((4, "d"), (4, "e")), keys=frame((3, None), (4, None)))
    expected = [(1, "c"), (2, "a"), (4, "d"), (4, "e")]
    assert rows(table.read()) == expected
    table.compact()
    table.replace(frame((5, "f")))
    assert rows(table.read()) == [*expected, (5, "f")]


def test_incremental_compaction_keeps_rows_and_skips_history(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr("pitchside.sources.writes.WRITES_PER_FOLD", 3)
    plain_table = Table(spark, str(tmp_path / "plain"), SCHEMA)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, "id")
    for table in (plain_table, keyed_table):
        table.rewrite(frame((8, "old"), (9, "old")))
    for name in "abc":
        plain_table.append(frame((1, name)))
        keyed_table.replace(frame((1, name)), keys=frame((9, None)))
        for table in (plain_table, keyed_table):
            table.fold()
    assert rows(plain_table.read()) == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (8, "old"),
        (9, "old"),
    ]
    assert rows(keyed_table.read()) == [(1, "c"), (8, "old")]
    assert [write[:2] for write in plain_table.writes.current()] == [(1, 0), (5, 2)]


def test_compaction_bounds_read_and_write_amplification_over_one_week(monkeypatch):
    writes_by_dir, fs_calls, copied_writes = {}, [], 0

    def fake_save(path):
        _, parent_dir, name = path.split("/")
        writes_by_dir.setdefault(parent_dir, []).append(name)

    def fake_children(_, path):
        fs_calls.append(path)
        return list(writes_by_dir.get(path.partition("/")[2], writes_by_dir))

    monkeypatch.setattr(folders, "children", fake_children)
    monkeypatch.setattr(folders, "exists", lambda _, path: not fs_calls.append(path))
    monkeypatch.setattr(folders, "size", lambda *_: 0)
    writer = SimpleNamespace(option=lambda *_: writer, save=fake_save)
    log = WriteLog(None, "table")
    for _ in range(7 * 1440):
        log.save(writer)
        while to_compact := log.foldable():
            log.save(writer, replacing_from=to_compact[0].first)
            copied_writes += to_compact[-1].number - to_compact[0].first
        fs_calls.clear()
        assert len(log.current()) <= 30 and len(fs_calls) <= 55
    assert copied_writes < 5 * 7 * 1440


def test_highest_id_is_unchanged_by_late_or_empty_append(spark, tmp_path):
    store = MatchStore(spark, str(tmp_path))
    for ids_df in (spark.range(6, 51, 44), spark.range(5, 6), spark.range(0)):
        store.table("match_minute_stats").append(ids_df.toDF("match_minute_stats_id"))
        assert store.highest_id("match_minute_stats") == 50


def test_staging_uses_checkpoint_dir_and_cleans_up_on_exit(spark, frame):
    with scratch.staged(spark, frame((1, "a"))) as staged_df:
        assert rows(staged_df) == [(1, "a")]
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.parent == Path(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
