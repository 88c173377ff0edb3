"""End-to-end match day pipeline: schedule, seed, alert, load, signal stops and write briefs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pitchside.core.scratch import checkpointed, staged
from pitchside.core.session import run_concurrently
from pitchside.jobs import ingest, signals
from pitchside.jobs.publish import ReportDesk
from pitchside.jobs.schedule import Scheduler
from pitchside.jobs.seed import seed_master_data
from pitchside.operators.match_state import match_states
from pitchside.operators.polls import filter_live
from pitchside.operators.scores import count_match_goals
from pitchside.sources.store import MatchStore
from pitchside.sources.tables import Table


def run_match_day(
    responses: DataFrame,
    polls: DataFrame,
    type_sheet: DataFrame,
    store: MatchStore,
    folder: str,
) -> DataFrame:
    """Run all stages on `store`, with other output in `folder`; return one row per polled match.

    Each stage is idempotent, so an interrupted run is resumed by rerunning it. Goal alerts are
    emitted before the load, because loaded goals are no longer detected as new. Alerts are tracked
    until the run completes, so a resumed run reports the same `alerts` as an uninterrupted one.
    """
    spark = store.spark
    existing_matches = store["football_match"]
    outbox = signals.goal_outbox(spark, folder)
    publisher = ReportDesk(spark, folder)
    uncounted_table = Table(spark, f"{folder}/uncounted_alert", "match_event_id bigint")

    with staged(spark, ingest.prepare_polls(polls, type_sheet)) as prepared:
        live = filter_live(prepared)
        stored_events = store["match_event"]
        states, goals, *_ = run_concurrently(
            spark,
            partial(
                checkpointed, match_states(prepared.filter("match_id IS NOT NULL"))
            ),
            partial(
                signals.alert_goals,
                live,
                type_sheet,
                stored_events,
                outbox,
                uncounted_table,
            ),
            partial(Scheduler(spark, folder).run, responses),
            partial(seed_master_data, responses, store),
        )
        ingest.ingest_prepared(prepared, type_sheet, store)
    polled_store = store.only_matches(states)
    run_concurrently(
        spark,
        partial(signals.signal_stops, states, signals.stop_signals(spark, folder)),
        partial(
            publisher.write_briefs, polled_store, states.filter("state = 'finished'")
        ),
    )

    uncounted_alerts = uncounted_table.read()
    alerts = goals.join(uncounted_alerts, "match_event_id", "left_semi")
    uncounted_table.rewrite(uncounted_alerts.join(goals, "match_event_id", "left_anti"))
    return (
        states.join(count_match_goals(polled_store), "match_id", "left")
        .join(_count_rows_per_match(existing_matches, "stored"), "match_id", "left")
        .join(_count_rows_per_match(alerts, "alerts"), "match_id", "left")
        .join(
            _count_rows_per_match(polled_store["match_minute_stats"], "stats_rows"),
            "match_id",
            "left",
        )
        .join(
            _count_rows_per_match(polled_store["match_assignment"], "assignments"),
            "match_id",
            "left",
        )
        .selectExpr(
            "match_id",
            """CASE WHEN stored IS NOT NULL THEN 'stored'
                    WHEN home_team_id IS NOT NULL THEN 'seeded'
                    ELSE 'unknown' END AS origin""",
            "state",
            "coalesce(alerts, 0) AS alerts",
            "coalesce(stats_rows, 0) AS stats_rows",
            "home_goals",
            "away_goals",
            "state = 'finished' AND assignments IS NOT NULL AS has_brief",
        )
    )


def _count_rows_per_match(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.groupBy("match_id").agg(count("*").alias(count_col))
