import json
from pitchside.operators.type_map import describe_types
from pitchside.plans import loading, polls
from pitchside.sources.landing import read_type_sheet
from tests import builders as b
from tests.builders import (
    MATCH_ID,
    after_kick_off,
    make_event,
    make_period,
    make_poll,
    make_snapshot,
    make_statistic,
)
from tests.compare import rows
from tests.scans import collect_scans


def make_sequential_polls(*snapshots):
    return [
        make_poll(poll_id, snapshot)
        for poll_id, snapshot in enumerate(snapshots, start=1)
    ]


def test_snapshot_state_is_derived_from_active_period_and_result(spark, make_data):
    ended = make_period(1, 48, False, started=1)
    cases = [
        (
            {"periods": [make_period(1, 5), make_period(2, 0, False)]},
            (1, 5, True, False, "live"),
        ),
        (
            {"periods": [ended, make_period(2, 46), make_period(3, 0)]},
            (2, 46, True, False, "live"),
        ),
        (
            {"periods": [ended, make_period(2, 0, False)]},
            (1, 48, False, False, "break"),
        ),
        (
            {"periods": [make_period(1, 1, None), make_period(2, 2, None)]},
            (2, 2, False, False, "break"),
        ),
        ({"periods": [make_period(None, None)]}, (-1, -1, True, False, "live")),
        (
            {"periods": [make_period(2, 94)], "result_info": ""},
            (2, 94, True, True, "finished"),
        ),
        ({"periods": [], "result_info": "Off"}, (-1, -1, False, True, "not_started")),
        ({"periods": None}, (-1, -1, False, False, "not_started")),
    ]
    data = make_data(
        poll_response=make_sequential_polls(
            *(make_snapshot(**fields) for fields, _ in cases)
        )
    )
    states = rows(polls.snapshot_states(spark, data.path))
    assert [state[4:] for state in states] == [expected for _, expected in cases]


def test_statistics_are_renamed_averaged_rounded_and_pivoted(spark, make_data):
    stats = [
        make_statistic(b.POSSESSION, "home", 54.5),
        make_statistic(b.POSSESSION, "away", 45.5),
        make_statistic(b.SHOTS, "home", -2.5),
        make_statistic(b.SHOTS, "HOME", 9),
        make_statistic(b.CORNERS, "away", 2),
        make_statistic(b.CORNERS, "away", None),
        make_statistic(b.CORNERS_AGAIN, "away", 5),
        make_statistic(b.THROW_INS, "home", 9),
        make_statistic(None, "home", 9),
    ]
    data = make_data(
        poll_response=make_sequential_polls(
            make_snapshot(statistics=stats), make_snapshot()
        )
    )
    wide_df = polls.snapshot_minute_stats(spark, data.path)
    non_null_stats = [
        {
            name: value
            for name, value in zip(wide_df.columns[5:], row[5:])
            if value is not None
        }
        for row in rows(wide_df)
    ]
    assert non_null_stats == [
        {"possession_home": 55, "shots_home": -3, "corners_away": 4},
        {},
    ]


def test_reads_type_sheet_from_csv_without_metadata(spark, tmp_path):
    csv_path = tmp_path / "types.csv"
    csv_path.write_text(
        'code,type_id,developer_name\ng,14,GOAL\nr,700,"ÍNDEX, ""DEEP"" "\nn,701,\n'
    )
    assert rows(describe_types(read_type_sheet(spark, str(csv_path)))) == [
        (14, "goal", True),
        (700, 'índex, "deep" ', False),
        (701, None, False),
    ]


def test_new_goals_excludes_events_already_stored_as_goals(spark, make_data):
    events = [
        make_event(1),
        make_event(2),
        make_event(3),
        make_event(4, type_id=16),
        make_event(None),
    ]
    data = make_data(
        poll_response=make_sequential_polls(
            make_snapshot(events=events),
            make_snapshot(events=[make_event(3, minute=99)]),
        ),
        match_event=[(1, 1, 14), (2, 1, 19)],
    )
    assert rows(polls.new_goals(spark, data.path), "match_event_id", "minute") == [
        (2, 12),
        (3, 12),
    ]


def test_merge_players_keeps_first_valid_name_and_prefers_main_player(spark, make_data):
    first_events = [
        make_event(
            1,
            player_id=1,
            player_name="x" * 51,
            related_player_id=2,
            related_player_name="Assist",
        ),
        make_event(
            2,
            player_id=2,
            player_name="Main",
            related_player_id=3,
            related_player_name="Third",
        ),
        make_event(3, player_id=None),
    ]
    second_events = [
        make_event(1, player_id=1, player_name="Late"),
        make_event(2, player_id=3),
        make_event(3),
    ]
    data = make_data(
        poll_response=make_sequential_polls(
            make_snapshot(events=first_events), make_snapshot(events=second_events)
        ),
        player=[(7, "Stored")],
    )
    assert rows(loading.merge_players(spark, data.path)) == [
        (1, "Late", True),
        (2, "Main", True),
        (3, "Third", True),
        (7, "Stored", False),
    ]


def test_event_revisions_span_block_boundaries(spark, make_data, many_partitions):
    scorers = [7] * 45 + [8] + [7] * 30 + [9] * 24
    snapshots = [
        make_snapshot(events=[make_event(1, player_id=scorer)]) for scorer in scorers
    ]
    data = make_data(poll_response=make_sequential_polls(*snapshots, make_snapshot()))
    revisions_df = polls.event_revisions(spark, data.path)
    assert rows(
        revisions_df, "version", "player_id", "valid_from", "valid_to", "withdrawn"
    ) == [
        (1, 7, after_kick_off(1), after_kick_off(46), True),
        (2, 8, after_kick_off(46), after_kick_off(47), True),
        (3, 7, after_kick_off(47), after_kick_off(77), True),
        (4, 9, after_kick_off(77), None, True),
    ]


def test_outage_failure_count_excludes_interval_boundaries(spark, make_data):
    successful_polls = [
        make_poll(n, make_snapshot(), fetched_at=after_kick_off(m))
        for n, m in enumerate([1, 3.5, 6.1, 7, 20])
    ]
    failures = [
        (0, 500),
        (2, 500),
        (3.5, 500),
        (3.6, 500),
        (6, 200),
        (6.5, 500),
        (21, 500),
    ]
    failed_polls = [
        make_poll(10 + n, fetched_at=after_kick_off(m), status=code)
        for n, (m, code) in enumerate(failures)
    ]
    data = make_data(poll_response=successful_polls + failed_polls * 2)
    assert rows(polls.poll_outages(spark, data.path)) == [
        (MATCH_ID, after_kick_off(3.5), after_kick_off(6.1), 2, 1),
        (MATCH_ID, after_kick_off(7), after_kick_off(20), 0, 0),
    ]


def test_statistics_of_polls_without_duplicates_are_not_shuffled(
    spark, make_data, monkeypatch
):
    monkeypatch.setattr("pitchside.operators.polls.FEW_POLLS", 0)
    monkeypatch.setattr("pitchside.sources.landing.spread", lambda df: df)
    raw_polls = make_sequential_polls(
        *(make_snapshot(n, statistics=[make_statistic(1, "home", n)]) for n in (1, 2))
    )
    stats_df = polls.snapshot_statistics(
        spark, make_data(poll_response=[*raw_polls, raw_polls[0]]).path
    )
    assert [scan.is_shuffled for scan in collect_scans(stats_df, "poll_response")] == [
        False,
        True,
    ]
    assert rows(stats_df, "poll_id", "stat_value") == [(1, 1.0), (2, 2.0)]
