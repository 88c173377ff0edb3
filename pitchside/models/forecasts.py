"""In-play forecasts, trained on matches before a cut-off and applied to those on or after it.

Features use only data up to the current minute and are binned into small integers. Out-of-range
values are clipped to the outermost bin: a five-goal lead is treated as a four-goal lead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchside.core.scratch import checkpointed
from pitchside.models.softmax import SoftmaxModel
from pitchside.operators.scores import (
    MINUTE_WINDOW,
    count_goals_by_minute,
    get_match_results,
    running_score_exprs,
)
from pitchside.operators.timeline import MINUTE_KEY, get_first_row_per_minute
from pitchside.schemas import home_away_columns
from pitchside.sources.store import Store

# Maximum plausible attacks per side per minute; a larger counter increase is a data error.
_MAX_INCREASE_PER_MINUTE = 6


def _build_minute_features(store: Store) -> DataFrame:
    """Return each side's goals, running score and attack counter deltas per match and minute."""
    counter_cols = home_away_columns(["attacks", "danger_attacks"])

    def build_delta_sql(column: str) -> str:
        prev_value, prev_minute = (
            f"coalesce(lag({expr}) IGNORE NULLS OVER ({MINUTE_WINDOW}), 0)"
            for expr in (column, f"nvl2({column}, match_minute, NULL)")
        )
        max_delta = (
            f"{_MAX_INCREASE_PER_MINUTE} * greatest(match_minute - {prev_minute}, 1)"
        )
        return f"least(greatest({column} - {prev_value}, 0), {max_delta}) AS {column}"

    delta_exprs = map(build_delta_sql, counter_cols)
    return (
        get_first_row_per_minute(store["match_minute_stats"], counter_cols)
        .join(count_goals_by_minute(store), MINUTE_KEY, "left")
        .selectExpr(
            *MINUTE_KEY,
            "home_goals",
            "away_goals",
            *running_score_exprs(),
            *delta_exprs,
        )
    )


def _train_test_split(
    df: DataFrame, cut_off: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    df = checkpointed(df.filter("match_date IS NOT NULL"))
    return df.filter(col("match_date") < cut_off), df.filter(
        col("match_date") >= cut_off
    )


def _bin_sql(sql: str, low: int, high: int) -> str:
    return f"int(least(greatest(rint({sql}), {low}), {high}))"


def predict_win_probabilities(store: Store, cut_off: dt.datetime) -> DataFrame:
    """Predict home win, draw and away win probabilities at minutes 1 to 90, from `cut_off` onwards.

    As time runs out, the goal margin matters more and an advantage in dangerous attacks less.
    """
    attack_diff = (
        f"sum(danger_attacks_home - danger_attacks_away) OVER ({MINUTE_WINDOW})"
    )
    attack_edge = f"12 * {attack_diff} / (match_minute + 20)"
    labels_df = get_match_results(store).selectExpr(
        "match_id", "match_date", "int(1 - sign(home_goals - away_goals)) AS label"
    )
    features_df = (
        _build_minute_features(store)
        .filter("match_minute BETWEEN 1 AND 90")
        .selectExpr(
            *MINUTE_KEY,
            f"{_bin_sql('home_score - away_score', -4, 4)} AS margin",
            f"{_bin_sql(attack_edge, -8, 8)} AS edge",
        )
        .join(labels_df, "match_id")
    )
    train_df, test_df = _train_test_split(features_df, cut_off)
    time_left = "sqrt((96 - match_minute) / 96)"
    terms = [
        "1",
        f"1 / {time_left}",
        "margin",
        f"margin / {time_left}",
        f"abs(margin) / {time_left}",
        "int(margin = 0)",
        "edge",
        f"edge * {time_left}",
    ]
    model = SoftmaxModel.fit(
        train_df, ["match_minute", "margin", "edge"], terms, classes=3
    )
    probability_cols = ["p_home", "p_draw", "p_away"]
    return model.predict(test_df, probability_cols).select(
        *MINUTE_KEY, *probability_cols
    )


def predict_goal_threat(
    store: Store, cut_off: dt.datetime, horizon: int = 10
) -> DataFrame:
    """Predict each side's probability of scoring within `horizon` minutes, from `cut_off` onwards.

    Features include both sides' attacks in the last ten minutes and the side's rate so far.
    """
    lookback = f"OVER ({MINUTE_WINDOW} RANGE 9 PRECEDING)"
    lookahead = (
        f"OVER ({MINUTE_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    )

    def build_side_sql(side: str, opponent: str) -> str:
        rate = f"try_divide(10 * sum(danger_attacks_{side}) OVER ({MINUTE_WINDOW}), match_minute + 5)"
        return f"""struct(
            '{side}' AS side,
            {_bin_sql(f"sum(danger_attacks_{side}) {lookback}", 0, 15)} AS danger,
            {_bin_sql(f"sum(danger_attacks_{opponent}) {lookback} / 2", 0, 7)} AS danger_against,
            {_bin_sql(f"sum(attacks_{side}) {lookback} / 3", 0, 9)} AS attacks,
            {_bin_sql(rate, 0, 12)} AS danger_rate,
            match_minute < 8 AS early,
            int(coalesce(sum({side}_goals) {lookahead}, 0) > 0) AS label) AS {side}"""

    valid_matches = store["football_match"].filter("home_team_id <> away_team_id")
    features_df = (
        _build_minute_features(store)
        .selectExpr(
            *MINUTE_KEY, build_side_sql("home", "away"), build_side_sql("away", "home")
        )
        .filter(f"match_minute BETWEEN 1 AND {90 - horizon}")
        .join(valid_matches, "match_id")
        .selectExpr(*MINUTE_KEY, "match_date", "inline(array(home, away))")
    )
    train_df, test_df = _train_test_split(features_df, cut_off)
    attack_cols = ["danger", "danger_against", "attacks", "danger_rate"]
    terms = ["1", "int(side = 'home')", "int(early)", "log1p(danger)", *attack_cols]
    model = SoftmaxModel.fit(
        train_df, ["side", "early", *attack_cols], terms, classes=2
    )
    predictions_df = model.predict(test_df, ["p_none", "probability"])
    return predictions_df.select(*MINUTE_KEY, "side", "probability")
