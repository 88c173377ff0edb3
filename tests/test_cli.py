import pytest

from pitchside.cli import main
from pitchside.jobs.dashboard import Dashboard
from pitchside.jobs.verify import ArchiveCheck
from pitchside.sources.store import MatchStore
from tests.builders import (
    MATCH_ID,
    make_event,
    make_poll,
    make_snapshot,
    make_stats_row,
)
from tests.compare import rows


def test_export_to_dashboard_end_to_end(spark, make_data, tmp_path, capsys):
    data_dir = make_data(
        poll_response=[make_poll(1, make_snapshot(12, events=[make_event(1)]))]
    ).path
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "out")
    poll_args = ["--polls", f"{data_dir}/poll_response.parquet"]
    type_sheet_args = ["--type-sheet", f"{data_dir}/type_sheet.parquet"]

    main(["create", *store_args, "--export", data_dir])
    main(["live-ingest", *store_args, *poll_args, *type_sheet_args])
    main(["dashboard", *store_args, "--out", output_dir, "--match-id", str(MATCH_ID)])
    capsys.readouterr()
    main(
        [
            "sql",
            *store_args,
            "--text",
            "SELECT * FROM player WHERE player_id = :id",
            "--bind",
            "id=7",
        ]
    )

    assert "Okafor" in capsys.readouterr().out
    assert rows(
        Dashboard(spark, output_dir).timeline.read(), "match_minute", "home_score"
    ) == [(12, 1)]

    for filter_args, expected_output in [
        (["--match-id", "100", "--minute", "12"], "12 | Goal | Okafor | Harbour"),
        (
            ["--home", "Harbour", "--season", "2024/25", "--minute", "13"],
            "no_such_minute",
        ),
        (["--away", "Harbour", "--minute", "12"], "(0 rows)"),
    ]:
        main(["ask", *store_args, *filter_args, "--statistics", "Saves"])
        assert expected_output in capsys.readouterr().out
    with pytest.raises(ValueError, match="Unknown statistics"):
        main(["ask", *store_args, "--minute", "12", "--statistics", "luck"])


def test_nonexistent_store_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no match store"):
        main(["check", "--store", str(tmp_path / "stroe")])


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--polls", "somewhere"])
    assert "--type-sheet, --store" in capsys.readouterr().err


def test_record_verify_organize_and_retire_end_to_end(
    spark, make_data, tmp_path, capsys
):
    data_dir = make_data(
        poll_response=[make_poll(1, make_snapshot())],
        match_minute_stats=[make_stats_row(1, 9, saves_home=4321)],
    ).path
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "out")
    archive_args = [
        "--polls",
        f"{data_dir}/poll_response.parquet",
        "--archive",
        str(tmp_path / "archive"),
    ]

    main(["create", *store_args, "--export", data_dir])
    main(["live-record", *archive_args])
    main(["mend", *archive_args, "--out", str(tmp_path / "mended")])
    main(["verify", *archive_args, "--out", output_dir])
    assert rows(
        ArchiveCheck(spark, output_dir).days.read(), "archived_count", "differs"
    ) == [(1, False)]

    main(["organize", *store_args, "--out", output_dir])
    capsys.readouterr()
    main(
        [
            "totals",
            *store_args,
            "--facts",
            output_dir,
            "--match-day",
            "2025-06-07",
            "--season-id",
            "20",
        ]
    )
    assert "4321" in capsys.readouterr().out
    for command in (["totals"], ["ask", "--minute", "9", "--statistics", "saves"]):
        main([*command, *store_args, "--facts", output_dir, "--home", "Harbour"])
        assert "4321" in capsys.readouterr().out
    main(["merge", *store_args, "--facts", output_dir])
    assert "2025-06-07" not in capsys.readouterr().out

    main(
        [
            "retire",
            *store_args,
            "--history",
            str(tmp_path / "history"),
            "--cut-off",
            "2025-06-08",
        ]
    )
    history = MatchStore.existing(spark, str(tmp_path / "history"))
    assert rows(history["match_minute_stats"], "saves_home") == [(4321,)]

    capsys.readouterr()
    main(["revise", *store_args, "--facts", output_dir])
    assert "2025-06-07" in capsys.readouterr().out
    main(["totals", *store_args, "--facts", output_dir])
    assert not any(map(str.isdigit, capsys.readouterr().out))
