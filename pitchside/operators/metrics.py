"""Chart metrics for the match page, computed from a timeline with one row per match and minute.

Lookback windows are measured in rows rather than minutes unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchside.operators.scores import MINUTE_WINDOW
from pitchside.operators.timeline import MINUTE_KEY, validate_statistic_names
from pitchside.schemas import SIDES, STATISTICS, home_away_columns

# The statistics that each chart shows.
RADARS = {
    "attack": ("shots", "attacks", "possession", "corners", "passes"),
    "defence": ("saves", "fouls", "shots_blocked"),
}
RADAR_STATISTICS = tuple(name for names in RADARS.values() for name in names)
COMPARED_STATISTICS = ("possession", "shots", "attacks", "corners", "fouls")


def unpivot_statistics_sql(names: Sequence[str], **templates: str) -> str:
    """Build SQL that unpivots to one row per `statistic`, with a `<side>_<key>` per template.

    In a template, `{}` is a placeholder for the statistic's home or away column.
    """
    fields = [f"{side}_{key}" for key in templates for side in SIDES]
    values = []
    for name in names:
        values.append(f"'{name}'")
        values += [
            sql.replace("{}", c)
            for sql in templates.values()
            for c in home_away_columns([name])
        ]
    return (
        f"stack({len(names)}, {', '.join(values)}) AS (statistic, {', '.join(fields)})"
    )


def build_stat_series(timeline: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return home and away values of the named statistics, one row per minute and statistic."""
    return timeline.selectExpr(
        *MINUTE_KEY, unpivot_statistics_sql(validate_statistic_names(names), value="{}")
    )


def compute_stat_deltas(
    timeline: DataFrame, columns: Sequence[str] = STATISTICS
) -> DataFrame:
    """Compute each column's signed delta from the previous row, or 0 for a match's first row."""
    deltas = (
        f"coalesce({c} - lag({c}) OVER ({MINUTE_WINDOW}), 0) AS {c}_change"
        for c in columns
    )
    return timeline.selectExpr(*MINUTE_KEY, *deltas)


def compute_radar_shares(
    timeline: DataFrame,
    radars: Mapping[str, Sequence[str]] = RADARS,
    max_span: int = 15,
) -> DataFrame:
    """Compute each side's form (its rolling mean delta) and its share of the combined form.

    The span in rows equals the match minute, capped at `max_span`. Form is null if the match has
    fewer rows so far. The deltas in a span sum to its last value minus the value before the span.
    """
    names = validate_statistic_names(
        [name for group in radars.values() for name in group]
    )
    radar_cases = " ".join(
        f"WHEN '{name.lower()}' THEN '{title}'"
        for title, group in radars.items()
        for name in group
    )
    history = f"""collect_list(struct({", ".join(home_away_columns(names))}))
                  OVER ({MINUTE_WINDOW} ROWS {max_span} PRECEDING)"""
    baseline = """CASE WHEN span BETWEEN 1 AND size(history)
                       THEN try_element_at(history, -least(span + 1, size(history))) END"""
    divisor = "greatest(1, home_form + away_form)"
    return (
        timeline.selectExpr("*", f"{history} AS history")
        .selectExpr("*", f"least({max_span}, match_minute) AS span")
        .selectExpr("*", f"{baseline} AS baseline")
        .selectExpr(
            *MINUTE_KEY,
            unpivot_statistics_sql(names, form="try_divide({} - baseline.{}, span)"),
        )
        .selectExpr(
            *MINUTE_KEY,
            "statistic",
            f"CASE statistic {radar_cases} END AS radar",
            "home_form",
            "away_form",
            *(f"100 * {side}_form / {divisor} AS {side}_share" for side in SIDES),
        )
    )


def compare_sides_by_minute(
    timeline: DataFrame, names: Sequence[str] = COMPARED_STATISTICS
) -> DataFrame:
    """Return each side's value, delta from exactly one minute earlier, proportion and label."""
    names = validate_statistic_names(names)
    previous = f"lag(struct(match_minute, {', '.join(home_away_columns(names))})) OVER ({MINUTE_WINDOW})"
    delta = "if(previous.match_minute = match_minute - 1, {} - previous.{}, NULL)"
    divisor = "greatest(1, home_value + away_value)"
    unit = "if(statistic = 'possession', '%', '')"
    return (
        timeline.selectExpr("*", f"{previous} AS previous")
        .selectExpr(
            *MINUTE_KEY, unpivot_statistics_sql(names, value="{}", change=delta)
        )
        .selectExpr(
            "*",
            *(f"{side}_value / {divisor} AS {side}_proportion" for side in SIDES),
            *(f"concat(string({side}_value), {unit}) AS {side}_text" for side in SIDES),
        )
    )
