import pytest

from pitchside.jobs.compact import compact_minute_stats
from pitchside.jobs.create_store import create_store, describe_store
from pitchside.schemas import EVENT_TYPES, STORE_TABLES
from pitchside.sources.store import MatchStore
from tests.builders import HOME, MATCH_ID, make_stats_row
from tests.compare import rows


def test_create_store_creates_all_tables_and_seeds_event_types(spark, tmp_path):
    store = MatchStore(spark, str(tmp_path))
    create_store(store)
    row_counts = dict(rows(describe_store(store), "table_name", "row_count"))
    assert row_counts == dict.fromkeys(STORE_TABLES, 0) | {"event_type": 8}
    assert rows(store["event_type"]) == list(EVENT_TYPES.items())
    assert len(store["match_minute_stats"].columns) == 55


def test_team_code_over_max_length_is_copied_with_warning(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "Harbour", "x" * 11)], ["team_id", "team_name", "team_code"]
    )
    store = MatchStore(spark, str(tmp_path))
    with pytest.warns(UserWarning, match="length:team_code"):
        create_store(store, {"team": df})
    assert rows(store["team"]) == [(1, "Harbour", "x" * 11, None)]


def test_sql_parameters_are_bound_as_literals(make_data):
    store = make_data().store()
    query = "SELECT team_id FROM team WHERE team_name = :name"
    assert rows(store.sql(query, {"name": "Harbour"})) == [(HOME,)]
    # Simulate a SQL injection attempt.
    assert rows(store.sql(query, {"name": "' OR '1' = '1"})) == []
    positional_df = store.sql(
        "SELECT type_name FROM event_type WHERE event_type_id = ?", [14]
    )
    assert rows(positional_df) == [("goal",)]


def test_compaction_deduplicates_stats_and_preserves_events(make_data):
    store = make_data(
        match_minute_stats=[
            make_stats_row(5, 1, shots_home=1),
            make_stats_row(3, 1, shots_home=1),
            make_stats_row(4, 1, shots_away=1),
            make_stats_row(6, None),
            make_stats_row(7, None),
        ],
        match_event=[(1, 5), (2, 3), (3, 7)],
    ).store_copy()
    assert rows(compact_minute_stats(store)) == [
        (3, MATCH_ID, 1, 1, 2, 2),
        (4, MATCH_ID, 1, 1, 1, 0),
        (6, MATCH_ID, 1, None, 2, 1),
    ]
    assert rows(compact_minute_stats(store), "copies") == [(1,)] * 3
    assert rows(store["match_event"], "match_minute_stats_id") == [(3,), (3,), (6,)]
    shots = rows(
        store["match_minute_stats"], "match_minute_stats_id", "shots_home", "shots_away"
    )
    assert shots == [(3, 1, None), (4, None, 1), (6, None, None)]
