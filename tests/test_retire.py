import pytest

from pitchside.jobs.create_store import ConstraintError
from pitchside.jobs.retire import retire_matches
from pitchside.schemas import STORE_TABLES
from pitchside.sources.store import MatchStore
from tests.builders import AWAY, GOAL, HOME, MATCH_ID, after_kick_off, make_stats_row
from tests.compare import rows

OLD, OLDER, UNDATED = 1, 2, 3


@pytest.fixture
def store(make_data):
    """Return a store where `OLD` was loaded last and has an assisted goal by a third team."""
    return make_data(
        team=[(n, f"Team {n}") for n in range(1, 6)],
        football_match=[
            (OLD, HOME, AWAY, after_kick_off(-1)),
            (OLDER, HOME, AWAY, after_kick_off(-99)),
        ]
        + [(UNDATED, HOME, 4), (MATCH_ID, HOME, 5, after_kick_off(0))],
        match_assignment=[(1, MATCH_ID, 10, 20), (2, OLD, 10, 20), (3, OLD, 10, 20)],
        match_minute_stats=[make_stats_row(1, 5), make_stats_row(2, 5, match_id=OLD)],
        match_event=[(1, 1, GOAL, HOME), (2, 2, GOAL, 3)],
        player=[(7, "Okafor"), (8, "Lind"), (9, "Sato")],
        player_match_event=[(1, 9, None, 1), (2, 7, 8, 2)],
    ).store_copy()


@pytest.fixture
def history(spark, tmp_path):
    return MatchStore(spark, str(tmp_path))


def collect_ids_by_table(store):
    table_names = [name for name in STORE_TABLES if name != "event_type"]
    return [[row[0] for row in rows(store[name])] for name in table_names]


def test_retire_matches_aborts_on_id_conflict_in_history(spark, store, history):
    conflict_df = spark.createDataFrame(
        [(2, 55)], "match_minute_stats_id bigint, match_id bigint"
    )
    history.table("match_minute_stats").append(conflict_df)
    with pytest.raises(ConstraintError, match="1 match_minute_stats"):
        retire_matches(store, history, after_kick_off(0))
    assert (store["football_match"].count(), history["football_match"].count()) == (
        4,
        0,
    )
