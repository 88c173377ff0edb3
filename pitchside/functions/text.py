"""Column expressions for formatting labels and messages."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    replace,
    substr,
    substring,
    upper,
)

from pitchside.schemas import EVENT_TYPES

# Escape the ampersand first to avoid double escaping. Carriage returns are escaped because
# browsers normalize them to line feeds.
_HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "\r": "&#13;",
}


def render_template(
    template: str,
    missing: str | None = None,
    fields: Column | None = None,
    **values: Column,
) -> Column:
    """Fill each `{name}` in `template` from `values`, else from the struct `fields` or the row.

    Null values are rendered as `missing`. If `missing` is not set, any null makes the result null.
    """
    get_column = col if fields is None else fields.getField
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            value = (values[name] if name in values else get_column(name)).cast(
                "string"
            )
            parts.append(value if missing is None else coalesce(value, lit(missing)))
    return concat(*parts)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def escape_html(text: Column) -> Column:
    """Escape `text` so that it round-trips through HTML and is never interpreted as markup."""
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def event_type_name(code_col: str = "event_type_id") -> Column:
    """Map the stored event type code in `code_col` to its name."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in EVENT_TYPES.items()
    )
    return expr(f"CASE {code_col} {when_clauses} END")


def goal_message() -> Column:
    """Build the goal alert message from the `minute`, `player_name` and `team_id` columns."""
    return render_template(
        "GOAL! {minute}' {player_name} scores for {team_id}.", missing="unknown"
    )


def schedule_name(prefix: str) -> Column:
    """Build the polling schedule name from `prefix` and the `match_id` column."""
    return render_template("{prefix}-{match_id}", prefix=lit(prefix))
