"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    unix_micros,
    unix_seconds,
    when,
)

# A match is polled for this long after its kick-off.
MATCH_WINDOW = "INTERVAL 3 HOURS"

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A({_DAY})(?:[ T]({_HOUR_MINUTE})(:[0-5]\d(?:\.\d+)?)?(?:Z|([+-]{_HOUR_MINUTE}))?)?\z"
_PLAIN_TIME = rf"\A{_DAY} {_HOUR_MINUTE}:[0-5]\d\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time and offset into a timestamp, or null if invalid.

    The time defaults to midnight and the offset defaults to UTC.
    """

    def extract(group: int, default: str) -> Column:
        captured = nullif(regexp_extract(text, _ISO_TIME, group), lit(""))
        return coalesce(captured, lit(default))

    utc_text = concat(
        extract(1, ""), lit(" "), extract(2, "00:00"), extract(3, ":00"), lit("Z")
    )
    offset = extract(4, "00:00").cast("interval hour to minute")
    return when(text.rlike(_ISO_TIME), utc_text.try_cast("timestamp_ltz") - offset)


def parse_plain_time(text: Column) -> Column:
    """Parse exactly `yyyy-MM-dd HH:mm:ss` as a UTC timestamp; return null for any other input."""
    return when(
        text.rlike(_PLAIN_TIME), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def format_utc(
    timestamp: Column | str, date_pattern: str, separator: str = " "
) -> Column:
    """Format a timestamp in UTC as `date_pattern`, followed by `separator` and `HH:mm`."""
    seconds = pmod(unix_seconds(timestamp), lit(86_400))
    time_text = format_string(
        "%02d:%02d", floor(seconds / 3600), floor(seconds % 3600 / 60)
    )
    return concat(
        date_format(utc_date(timestamp), date_pattern), lit(separator), time_text
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return Unix epoch seconds as an exact decimal with microsecond precision."""
    return (unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000).cast(
        "decimal(19,6)"
    )


def window_end(kick_off: Column) -> Column:
    """Return the end of a match's polling window."""
    return kick_off + expr(MATCH_WINDOW)
