import datetime as dt
import html

from pyspark.sql.functions import col

from pitchside.functions import strict_json, text, times
from tests.builders import after_kick_off


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate `expression` with `inputs` as the `value` column and return the results keyed by input."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(
        zip(inputs, df.select(expression.alias("result")).toArrow()[0].to_pylist())
    )


def test_is_valid_json_requires_exactly_one_complete_value(spark):
    valid = ['{"a": 1}', ' {\n"a": [1, {}]\n} ', "[]", "null", "12", '"text"']
    # Synthetic inputs, each intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{},",
        "1 2",
    ]
    malformed += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": tru, "b": 1}',
        '{"a": "\t"}',
        "{}]}",
    ]
    malformed += [
        '{}],"x":[1',
        '{}],"complete":true} junk',
        '{}],"text":[1',
        '{}]},"x":{"y":[1',
    ]
    malformed += ['{}],"x":[]}} junk', '{}],"x":[]},"y":{"z":[1']
    actual = evaluate(spark, strict_json.is_valid_json("value"), valid + malformed)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)


def test_strict_parsing_rejects_malformed_field_outside_schema(spark):
    expected = {
        '{"a": 1, "b": [2]}': 1,
        '{"a": 1, "b": [2,]}': None,
        '{"a": "1"}': None,
    }
    parsed = strict_json.parse_strict_json("value", "struct<a int>")["a"]
    assert evaluate(spark, parsed, list(expected)) == expected


def test_parse_iso_time_returns_utc_timestamps(spark):
    expected = {
        "2025-06-07 19:00:00": after_kick_off(0),
        "2025-06-07T19:00": after_kick_off(0),
        "2025-06-07T19:00:00Z": after_kick_off(0),
        "2025-06-07T21:00:00+02:00": after_kick_off(0),
        "2025-06-07T18:30-00:30": after_kick_off(0),
        "2025-06-07T19:00:00.1234567Z": after_kick_off(0)
        + dt.timedelta(microseconds=123_456),
        "2025-06-08": after_kick_off(300),
    }
    invalid = [
        None,
        "",
        "2025",
        "soon",
        "2025-02-29",
        "2025-06-07 24:00",
        "2025-06-07 19:00:60",
    ]
    invalid += [
        "2025-06-07Z",
        "2025-06-07 19",
        " 2025-06-07",
        "2025-06-07\n",
        "07/06/2025 19:00",
    ]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(spark, times.parse_iso_time(col("value")), list(expected)) == expected
    )


def test_timestamps_are_formatted_in_utc(spark):
    expected = {
        after_kick_off(5): "June 07, 2025 at 19:05",
        after_kick_off(299.9): "June 07, 2025 at 23:59",
        dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.UTC): "December 31, 1969 at 23:30",
        None: None,
    }
    formatted = times.format_utc("value", "MMMM dd, yyyy", " at ")
    assert evaluate(spark, formatted, list(expected), "timestamp") == expected


def test_goal_message(spark):
    goals_df = spark.createDataFrame(
        [(12, "Okafor", 1), (None, None, None)],
        "minute int, player_name string, team_id bigint",
    )
    assert [row[0] for row in goals_df.select(text.goal_message()).collect()] == [
        "GOAL! 12' Okafor scores for 1.",
        "GOAL! unknown' unknown scores for unknown.",
    ]


def test_capitalize_uppercases_first_letter_and_lowercases_rest(spark):
    expected = {
        "MISSED_PENALTY": "Missed_penalty",
        "own goal": "Own goal",
        "élan": "Élan",
        "": "",
    }
    assert evaluate(spark, text.capitalize(col("value")), list(expected)) == expected


def test_escape_html_round_trips(spark):
    escaped = evaluate(
        spark, text.escape_html(col("value")), ["<b>&amp;</b>", "\"'\r\n"]
    )
    for original, markup in escaped.items():
        assert html.unescape(markup) == original
        assert not set(markup) & set("<>\"'\r")
