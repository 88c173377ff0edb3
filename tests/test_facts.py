import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from pitchside.jobs.organize import (
    compute_fact_totals,
    compact_facts,
    organize_facts,
    refresh_facts,
    find_stale_days,
)
from pitchside.jobs.retire import retire_matches
from pitchside.operators.questions import query_matches_at_minute
from pitchside.operators.timeline import build_bucketed_timeline, match_timeline
from pitchside.sources.facts import FACT_ORDER, MatchFacts
from pitchside.sources.store import ExportedStore, MatchStore
from pitchside.sources.tables import Batch
from tests.builders import (
    AWAY,
    GOAL,
    HOME,
    after_kick_off,
    make_single_match_tables,
    make_stats_row,
    write_tables,
)
from tests.compare import rows
from tests.scans import collect_scans
from tests.settings import changed_settings

STATS, HOT, UNDATED = "match_minute_stats", 0, 24
DAYS = [dt.date(2025, 6, day) for day in (7, 8, 9)]


def tables():
    """Eight matches on each of three days and an undated one. The first has most of the rows."""
    dates = [*(after_kick_off(24 * 60 * (match // 8)) for match in range(24)), None]
    stats = [
        make_stats_row(n, 2 - n // 25, match_id=n % 25, shots_home=n // 25)
        for n in range(75)
    ]
    for n in range(75, 3000):
        stats.append(
            make_stats_row(n, n % 4 or None, 2 - n % 2, match_id=HOT, saves_away=n)
        )
    return make_single_match_tables() | {
        "football_match": [
            (match, HOME, AWAY, date) for match, date in enumerate(dates)
        ],
        "match_assignment": [
            (n, match, 10, 20) for n, match in enumerate([9, 9, 10, UNDATED])
        ],
        STATS: stats,
        "match_event": [(n, n, GOAL, HOME) for n in range(30)],
        "player": [(7, "Okafor"), (8, "Lind")],
        "player_match_event": [(n, 7 + n % 2, None, n // 2) for n in range(20)],
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ExportedStore(
        spark, write_tables(tmp_path_factory.mktemp("export"), **tables())
    )


@pytest.fixture(scope="module")
def folder(store, tmp_path_factory):
    path = tmp_path_factory.mktemp("facts")
    organize_facts(store, str(path))
    return path


@pytest.fixture
def facts(spark, store, folder):
    """The facts as a session opens them that knows nothing of them yet."""
    for table in spark.sql("SHOW TABLES").filter("NOT isTemporary").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield MatchFacts(store, str(folder))


def list_stats_files(folder, *days):
    return [
        file
        for day in days
        for file in folder.glob(f"*/{STATS}/*/match_day={day}/*/part-*")
    ]


def test_all_rows_are_kept_and_sorted_by_match_and_minute(store, facts, folder):
    for name in FACT_ORDER:
        assert rows(facts[name]) == rows(store[name])
    for file in list_stats_files(folder, "*"):
        stored = pq.read_table(
            file, columns=["match_id", "match_minute"], partitioning=None
        )
        order = [
            (row["match_id"], row["match_minute"] or 0) for row in stored.to_pylist()
        ]
        assert order == sorted(order)


def test_a_match_request_reads_one_bucket_of_one_day(facts):
    totals = compute_fact_totals(facts.only_match(9))
    assert [scan.files for scan in collect_scans(totals, "_buckets/")] == [1, 1, 1]
    assert [
        scan.buckets
        for scan in collect_scans(build_bucketed_timeline(facts.only_match(9)), STATS)
    ] == [1]
    assert rows(totals) == [(9, DAYS[1], 3, 1, 2, 3)]
    assert rows(compute_fact_totals(facts.only_match(404))) == []


def test_a_day_request_opens_only_its_day(facts, folder):
    totals = compute_fact_totals(facts.only_day(DAYS[2]))
    assert [scan.files for scan in collect_scans(totals, STATS)] == [
        len(list_stats_files(folder, DAYS[2]))
    ]
    assert rows(totals, "match_id") == [(match,) for match in range(16, 24)]
    assert rows(compute_fact_totals(facts.only_day(None))) == [
        (UNDATED, None, 3, 1, 0, 3)
    ]


def test_a_season_request_prunes_days_dynamically_and_keeps_undated_matches(
    facts, folder
):
    totals = compute_fact_totals(facts.only_season(20))
    (scan,) = collect_scans(totals, STATS)
    assert "dynamicpruning" in scan.filters
    assert (
        scan.files
        == len(list_stats_files(folder, DAYS[1], "__*"))
        < len(list_stats_files(folder, "*")) / 2
    )
    assert rows(totals, "match_id", "stats_rows") == [(9, 3), (10, 3), (UNDATED, 3)]


@pytest.mark.parametrize("is_few", [True, False])
def test_any_choice_of_matches_opens_only_its_files(
    spark, facts, folder, monkeypatch, is_few
):
    for limit in ("MAX_NAMED_MATCHES", "MAX_NAMED_DAYS"):
        monkeypatch.setattr(f"pitchside.sources.facts.{limit}", 10 * is_few)
    chosen = spark.createDataFrame(
        [(9,), (9,), (UNDATED,), (404,), (None,)], "match_id bigint"
    )
    view = facts.only_matches(chosen)
    (scan,) = collect_scans(compute_fact_totals(view), STATS)
    assert scan.files == (
        2 if is_few else len(list_stats_files(folder, DAYS[1], "__*"))
    )
    assert rows(compute_fact_totals(view)) == [
        (9, DAYS[1], 3, 1, 2, 3),
        (UNDATED, None, 3, 1, 0, 3),
    ]
    assert [
        scan.is_shuffled for scan in collect_scans(build_bucketed_timeline(view), STATS)
    ] == [False]
    assert rows(compute_fact_totals(view.only_day(None)), "match_id") == [(UNDATED,)]


def test_a_request_looks_for_no_other_days_and_writes_nothing(spark, facts, folder):
    before = set(folder.rglob("*"))
    assert facts.only_match(20)[STATS].count() == 3
    assert facts.only_day(dt.date(1999, 1, 1))[STATS].count() == 0
    (table,) = spark.sql("SHOW TABLES").filter("NOT isTemporary").collect()
    declared = rows(spark.sql(f"SHOW PARTITIONS {table.tableName}"))
    assert declared == [(f"revision=0/match_day={DAYS[2]}/surplus=false",)]
    assert facts.only_match(20)["player_match_event"].count() == 0
    assert facts[STATS].count() == 3000 and set(folder.rglob("*")) == before


def test_a_question_by_names_has_the_same_answer_as_from_the_store(store, facts):
    answers = (
        query_matches_at_minute(source, 2, ["shots"], season_name="2024/25")
        for source in (store, facts)
    )
    plain, organized = map(rows, answers)
    assert organized == plain and len(plain) == 3


def test_the_timeline_shuffles_no_stats_row_and_skips_the_bulk_of_a_hot_match(
    store, facts
):
    timeline = build_bucketed_timeline(facts)
    (scan,) = collect_scans(timeline, STATS)
    assert (scan.is_shuffled, scan.rows) == (False, 75 + 2)
    assert rows(timeline) == rows(match_timeline(store))


def test_a_timeline_task_reads_its_bucket_of_only_a_few_days(store, facts, monkeypatch):
    monkeypatch.setattr("pitchside.sources.facts.ROWS_PER_TASK", 8)
    placed = rows(
        build_bucketed_timeline(facts).withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in placed] == rows(match_timeline(store))
    days_of_tasks = {(row[-1], row[0] // 8) for row in placed if row[0] != UNDATED}
    assert len(days_of_tasks) == len(dict(days_of_tasks)) > facts.buckets


def test_a_hot_match_is_spread_over_tasks(store, tmp_path, settings, many_partitions):
    in_files = MatchStore(store.spark, str(tmp_path / "store"), base=store)
    in_files.table(STATS).rewrite(store[STATS].repartition(8))
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    facts = organize_facts(in_files, str(tmp_path / "facts"))
    assert len(list(tmp_path.glob(f"facts/*/{STATS}/*/*/surplus=true/part-*"))) > 2
    for view in (facts.only_day(DAYS[0]), facts.only_match(HOT)):
        hot = (
            view[STATS]
            .filter(f"match_id = {HOT}")
            .selectExpr("spark_partition_id() AS task")
        )
        assert max(count for _, count in rows(hot.groupBy("task").count())) < 1500


def test_a_later_load_adds_absent_rows_and_skips_other_files(spark, store, tmp_path):
    target = str(tmp_path)
    organize_facts(
        store.only_matches(spark.range(1, 20).toDF("match_id")), target, buckets=3
    )
    for _ in range(2):
        facts = organize_facts(store, target)
        assert [facts[name].count() for name in FACT_ORDER] == [3000, 30, 20]
    assert facts.buckets == 3

    key = "match_minute_stats_id"
    old_and_new = [(9, DAYS[1]), (10**9, DAYS[1])]
    offered = spark.createDataFrame(old_and_new, f"{key} bigint, match_day date")
    (scan,) = collect_scans(facts.holding(STATS, Batch.of(offered, key)), STATS)
    assert (
        scan.files == len(list_stats_files(tmp_path, DAYS[1])) and 0 < scan.rows < 8 * 3
    )


def copy_store_with_updates(store, folder, name, condition, **values):
    """A copy of `store` in which some rows of a table have other values, given as SQL."""
    copy = MatchStore(store.spark, str(folder), base=store)
    new = {
        column: expr(f"if({condition}, {sql}, {column})")
        for column, sql in values.items()
    }
    copy.table(name).rewrite(store[name].withColumns(new))
    return copy


@pytest.mark.parametrize(
    ("name", "condition", "values", "days"),
    [
        (
            STATS,
            "match_id = 9",
            {"shots_home": "NULL", "shots_away": "shots_home"},
            DAYS[1:2],
        ),
        ("match_event", "match_event_id = 24", {"team_id": AWAY}, [None]),
        (
            "player_match_event",
            "match_event_id = 1",
            {"related_player_id": 7},
            DAYS[:1],
        ),
        ("football_match", "match_id = 20", {"match_date": "NULL"}, [DAYS[2], None]),
    ],
)
def test_a_changed_value_makes_its_day_stale(
    facts, store, tmp_path, name, condition, values, days
):
    changed = copy_store_with_updates(store, tmp_path, name, condition, **values)
    assert rows(find_stale_days(changed, facts)) == [(day,) for day in days]


def test_only_stale_days_are_written_anew_and_later_loads_join_them(
    spark, store, tmp_path
):
    target = str(tmp_path / "facts")
    earlier = organize_facts(store, target)
    changed = copy_store_with_updates(
        store, tmp_path / "store", STATS, f"match_id = {UNDATED}", shots_home=5
    )
    retire_matches(
        changed, MatchStore(spark, str(tmp_path / "history")), after_kick_off(60)
    )

    assert refresh_facts(changed, target) == [None, DAYS[0]]
    assert refresh_facts(changed, target) == []
    assert earlier[STATS].count() == 3000
    assert len(list(tmp_path.glob(f"facts/*/{STATS}/revision=1/match_day=*"))) == 1

    late = changed[STATS].filter(f"match_id IN (9, {UNDATED})")
    changed.table(STATS).append(
        late.withColumn(f"{STATS}_id", col(f"{STATS}_id") + 5000)
    )
    facts = organize_facts(changed, target)
    for name in FACT_ORDER:
        assert rows(facts[name]) == rows(changed[name])
    timeline = build_bucketed_timeline(facts.only_season(20))
    assert [
        scan.rows for scan in collect_scans(facts.only_day(None)[STATS], STATS)
    ] == [6]
    assert rows(timeline) == rows(
        match_timeline(changed).filter(f"match_id IN (9, 10, {UNDATED})")
    )


def test_a_stopped_revision_changes_nothing_and_doubles_nothing(
    store, tmp_path, monkeypatch
):
    target = str(tmp_path / "facts")
    append = MatchFacts.append
    organize_facts(store, target)
    changed = copy_store_with_updates(
        store, tmp_path / "store", STATS, "match_id = 9", shots_home=5
    )

    def all_but_links(facts, name, new):
        if name == "player_match_event":
            raise OSError("stopped on purpose")
        append(facts, name, new)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(MatchFacts, "append", all_but_links)
        refresh_facts(changed, target)
    assert rows(compute_fact_totals(MatchFacts(store, target).only_match(9))) == [
        (9, DAYS[1], 3, 1, 2, 3)
    ]
    assert refresh_facts(changed, target) == [DAYS[1]]
    assert rows(compute_fact_totals(MatchFacts(store, target).only_match(9))) == [
        (9, DAYS[1], 3, 1, 2, 15)
    ]


def test_merging_keeps_all_rows_and_finds_minutes_that_filled_up(
    spark, make_data, tmp_path
):
    matches = [
        (0, HOME, AWAY, after_kick_off(0)),
        (1, HOME, AWAY, after_kick_off(24 * 60)),
        (2, HOME, AWAY, None),
    ]
    stats = [make_stats_row(n, 1, match_id=n % 3) for n in range(36)]
    whole = make_data(football_match=matches, match_minute_stats=stats).store()
    store = make_data(football_match=matches).store_copy()
    target = str(tmp_path)
    for part in range(2):
        store.table(STATS).append(whole[STATS].filter(f"{STATS}_id % 2 = {part}"))
        earlier = organize_facts(store, target)

    assert compact_facts(store, target, most_writes=2) == []
    assert compact_facts(store, target, DAYS[1], most_writes=1) == [None, DAYS[0]]
    merged = MatchFacts(store, target)
    assert merged.only_match(0).timeline_stats().count() == 1
    assert rows(merged.small_writes()) == [(DAYS[0], 1), (DAYS[1], 2), (None, 1)]
    assert rows(merged[STATS]) == rows(earlier[STATS]) == rows(whole[STATS])


def test_a_mistyped_folder_is_an_error(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="no match facts"):
        MatchFacts(store, str(tmp_path))


def test_stats_rows_get_their_day_and_mark_without_a_shuffle(
    store, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    offered = {}
    monkeypatch.setattr(
        MatchFacts, "append", lambda _, name, new: offered.update({name: new})
    )
    organize_facts(store, str(tmp_path))
    assert [scan.is_shuffled for scan in collect_scans(offered[STATS], STATS)] == [
        False
    ]
    unshuffled = rows(offered[STATS])
    assert len(unshuffled) == 3000 and "shots_home" not in offered[STATS].columns

    monkeypatch.setattr("pitchside.sources.tables.MAX_BROADCAST_KEYS", -1)
    organize_facts(store, str(tmp_path))
    assert rows(offered[STATS]) == unshuffled
