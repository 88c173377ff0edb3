import datetime as dt
import json

from pitchside.jobs import seed
from pitchside.jobs.schedule import Scheduler
from pitchside.operators.fixtures import validate
from pitchside.operators.schedules import parse_seed_records, compute_schedule_status
from pitchside.plans import fixtures
from tests.builders import (
    AWAY,
    HOME,
    MATCH_ID,
    after_kick_off,
    make_fixture,
    make_fixture_page,
    make_lookup_response,
    make_participant,
)
from tests.compare import rows


def test_validation_reports_first_error_per_fixture(spark, make_data):
    home = make_participant(HOME, "home")
    away = make_participant(AWAY, "away")
    cases = [
        ({"id": 1}, "missing_league_id"),
        (make_fixture(without="id"), "missing_match_id"),
        (make_fixture(without="participants", starting_at="soon"), "missing_team_data"),
        (make_fixture(starting_at=None, participants=[]), "bad_start_time"),
        (make_fixture(participants=[home]), "not_two_teams"),
        (make_fixture(participants=None), "not_two_teams"),
        (
            make_fixture(participants=[away, make_participant(3, "neutral"), home]),
            "no_home_team",
        ),
        (make_fixture(participants=[home, home]), "no_away_team"),
        (make_fixture(league_id=None), "null_id"),
    ]
    page = make_fixture_page(
        1, *(fixture for fixture, _ in cases), make_fixture(participants=[away, home])
    )
    folder = make_data(service_response=[page]).path
    *invalid_rows, valid_row = rows(fixtures.validate_fixtures(spark, folder))
    assert [row[3:] for row in invalid_rows] == [
        (error, None, None, None) for _, error in cases
    ]
    assert valid_row[2:] == (MATCH_ID, None, after_kick_off(0), HOME, AWAY)


def test_scheduler_writes_schedules_seed_records_and_rejection_reasons(
    spark, make_data, tmp_path
):
    team_without_code = make_participant(AWAY, "away", short_code=None)
    pages = [
        make_fixture_page(
            1,
            make_fixture(
                participants=[make_participant(HOME, "home"), team_without_code]
            ),
            make_fixture(None),
        ),
        make_fixture_page(
            2,
            make_fixture(5, starting_at="2025-06-09 12:00:00"),
            make_fixture(6, starting_at="x"),
        ),
        make_fixture_page(3, status=429),
        make_fixture_page(
            4,
            make_fixture(7, starting_at="2025-06-08 12:00:00"),
            fetched_at=after_kick_off(0),
        ),
    ]
    scheduler = Scheduler(spark, str(tmp_path), prefix="cup")
    scheduler.run(make_data(service_response=pages).responses(), dt.date(2025, 6, 6))
    rescheduled_page = make_fixture_page(
        5, make_fixture(starting_at="2025-06-07 20:00:00")
    )
    scheduler.run(
        make_data(service_response=[*pages[1:3], rescheduled_page]).responses()
    )

    ((*schedule, seed_record, _, response_id, position),) = rows(
        scheduler.schedules.read()
    )
    assert (response_id, position) == (1, 1)
    assert schedule == [
        MATCH_ID,
        dt.date(2025, 6, 7),
        "cup-100",
        "cup-2025-06-07-fixtures",
        after_kick_off(0),
        after_kick_off(180),
        "Schedule for fixture: Harbour vs Uplands",
    ]
    record = json.loads(seed_record)
    assert (record["match_id"], record["start_time"]) == (
        MATCH_ID,
        "2025-06-07 19:00:00",
    )
    assert record["team_data"][1] == {
        "team_2_team_id": AWAY,
        "team_2_name": "Listed 2",
        "team_2_code": None,
        "team_2_image": "2.png",
        "team_2_location": "away",
    }
    assert rows(scheduler.set_aside.read(), "response_id", "position", "reason") == [
        (1, 2, "null_id"),
        (2, 1, "not_next_day"),
        (2, 2, "bad_start_time"),
        (3, 0, "http_error"),
    ]


def test_seed_records_are_validated_like_fixtures(spark):
    home = {"team_2_team_id": "1", "team_2_location": "home", "team_2_code": None}
    away = {"team_1_team_id": 2, "team_1_location": "away", "team_1_code": "UPL"}
    record = {
        "match_id": 9,
        "league_id": 10,
        "season_id": 20,
        "start_time": "2025-06-07T19:00Z",
    }
    cases = [
        (record | {"team_data": [home, away]}, (None, 1, "UPL")),
        ({"match_id": 9}, ("missing_league_id", None, None)),
        ([], ("missing_match_id", None, None)),
        (record | {"team_data": [home, away, away]}, ("not_two_teams", None, None)),
        (
            record | {"team_data": None, "start_time": "soon"},
            ("bad_start_time", None, None),
        ),
    ]
    records_df = spark.createDataFrame(
        [
            (after_kick_off(0), 1, position, json.dumps(case))
            for position, (case, _) in enumerate(cases)
        ],
        ["fetched_at", "response_id", "position", "seed_record"],
    )
    validated_df = validate(parse_seed_records(records_df))
    actual = rows(validated_df, "position", "error", "home.team_id", "away.code")
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_schedule_stays_active_past_midnight_until_stopped(spark, make_data, tmp_path):
    late_kick_off_page = make_fixture_page(
        1, make_fixture(starting_at="2025-06-07 23:00:00")
    )
    scheduler = Scheduler(spark, str(tmp_path))
    scheduler.run(make_data(service_response=[late_kick_off_page]).responses())
    stop_signals_df = spark.createDataFrame(
        [(MATCH_ID, after_kick_off(360))], ["match_id", "as_of"]
    )

    def get_status(minutes, signals_df=stop_signals_df):
        status_df = compute_schedule_status(
            scheduler.schedules.read(), signals_df, after_kick_off(minutes)
        )
        return rows(status_df, "status", "minutes_saved", "retired")[0]

    assert get_status(239) == ("pending", 0, False)
    assert get_status(330) == ("active", 0, False)
    assert get_status(360) == ("stopped", 60, True)
    assert get_status(421, stop_signals_df.limit(0)) == ("expired", 0, True)


def test_seeding_inserts_master_data_only_for_accepted_fixtures(make_data):
    def make_participants(away_team_id, **fields):
        return [
            make_participant(HOME, "home"),
            make_participant(away_team_id, "away", **fields),
        ]

    page = make_fixture_page(
        1,
        make_fixture(201, league_id=11, participants=make_participants(3)),
        make_fixture(
            201,
            league_id=11,
            starting_at="2025-06-09",
            participants=make_participants(3, short_code="X"),
        ),
        make_fixture(202, season_id=404, participants=make_participants(4)),
        make_fixture(203, participants=make_participants(5)),
        make_fixture(MATCH_ID, league_id=11),
    )
    lookup_responses = [
        make_lookup_response(2, "leagues", 11, "Cup"),
        make_lookup_response(3, "teams", 3, "Old name"),
        make_lookup_response(4, "teams", 3, "Marsh"),
        make_lookup_response(5, "teams", 3, "Refused", status=404),
        make_lookup_response(6, "teams", 4, "Unused"),
        make_lookup_response(7, "teams", 5, "x" * 51),
        make_lookup_response(8, "teams", HOME, "Renamed"),
    ]
    data = make_data(service_response=[page, *lookup_responses])
    store = data.store_copy()

    assert [
        row[3:] for row in rows(seed.seed_master_data(data.responses(), store))
    ] == [
        ("seeded", True, True),
        ("seeded", False, False),
        ("unknown_season", False, False),
        ("too_long", False, False),
        ("seeded", False, True),
    ]
    rerun_df = seed.seed_master_data(data.responses(), store)

    assert set(rows(rerun_df, "match_added", "assignment_added")) == {(False, False)}
    assert rows(store["team"]) == [
        *rows(data.store()["team"]),
        (3, "Marsh", "T3", "3.png"),
    ]
    assert rows(store["competition"]) == [(10, "Coast League"), (11, "Cup")]
    assert rows(store["football_match"])[1:] == [(201, HOME, 3, after_kick_off(0))]
    assert rows(store["match_assignment"])[1:] == [
        (2, 201, 11, 20),
        (3, MATCH_ID, 11, 20),
    ]
    assert rows(seed.rejected_fixtures_table(store).read(), "match_id") == [
        (202,),
        (203,),
    ]
