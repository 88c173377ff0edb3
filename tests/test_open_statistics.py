import pytest

from pitchside.jobs.open_statistics import ExtensibleStatistics, extras_as_map
from tests import builders as b
from tests.compare import rows

SPECIAL_CHARS_NAME = 'l\'été "a.b" '


@pytest.fixture
def data(make_data):
    stats = [
        b.make_statistic(b.CORNERS, "home", 2),
        b.make_statistic(b.POSSESSION, "away", 40),
        b.make_statistic(b.THROW_INS, "home", 3),
        b.make_statistic(401, "home", 4),
        b.make_statistic(b.THROW_INS, "away", None),
        b.make_statistic(402, "away", 0.25),
        b.make_statistic(b.NAMELESS, "home", 1),
    ]
    polls = [b.make_poll(n, b.make_snapshot(n, statistics=stats)) for n in (1, 1, 2)]
    sheet = [
        *b.TYPE_NAMES.items(),
        (401, "ThrowIns"),
        (402, SPECIAL_CHARS_NAME.upper()),
    ]
    return make_data(
        poll_response=[*polls, b.make_poll(3, b.make_snapshot())], type_sheet=sheet
    )


def test_promotes_statistic_to_columns_without_reload(spark, data, tmp_path):
    table = ExtensibleStatistics(spark, str(tmp_path))
    table.load(data.polls().filter("poll_id = 1"), data.type_sheet())
    extras = [("ball_possession_away", 40.0), (f"{SPECIAL_CHARS_NAME}_away", 0.25)]
    assert rows(table.read().select("corners_home", extras_as_map())) == [
        (2, [*extras, ("throwins_home", 3.5)])
    ]

    for _ in range(2):
        table.promote("ThrowIns")
        table.load(data.polls(), data.type_sheet())
    columns = ["poll_id", "throwins_home", "throwins_away", extras_as_map()]
    expected = [(1, 3.5, None, extras), (2, 3.5, None, extras), (3, None, None, [])]
    assert rows(table.read().select(columns)) == expected
    old_df, new_df = (
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("open_*/*/*"))
    )
    assert (
        "throwins_home" not in old_df.columns
        and rows(new_df.select(columns)) == expected[1:]
    )

    for name, value in [("throwins_home", 3.5), *extras, ("unheard_of_home", None)]:
        assert rows(table.series(name), "poll_id", "value") == [
            (1, value),
            (2, value),
            (3, None),
        ]

    table.promote(SPECIAL_CHARS_NAME)
    table.compact()
    assert rows(table.read(), "throwins_home", f"`{SPECIAL_CHARS_NAME}_away`")[0] == (
        3.5,
        0.25,
    )


@pytest.mark.parametrize("name", ["corners", "Shots_Total", "possession", "a`b"])
def test_promote_rejects_fixed_statistics_and_invalid_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        ExtensibleStatistics(spark, str(tmp_path)).promote(name)
