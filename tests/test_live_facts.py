import datetime as dt

import pytest

from pitchside.jobs.organize import compute_fact_totals, organize_facts, find_stale_days
from pitchside.sources.facts import MatchFacts
from pitchside.streaming.facts import LiveFacts
from tests.builders import (
    AWAY,
    HOME,
    KICK_OFF,
    MATCH_ID,
    after_kick_off,
    make_event,
    make_poll,
    make_snapshot,
)
from tests.compare import rows

DAY = dt.date(2025, 6, 7)
LATER_DAY = dt.date(2025, 6, 9)


def test_recovers_failed_batch_and_compacts_past_day(make_data, landing, tmp_path):
    data = make_data(
        football_match=[
            (MATCH_ID, HOME, AWAY, KICK_OFF),
            (7, AWAY, HOME, after_kick_off(48 * 60)),
        ]
    )
    store = data.store_copy()
    folder = str(tmp_path / "facts")
    original_append = MatchFacts.append
    organize_facts(store, folder)

    def ingest_polls(*polls):
        landing.land(polls)
        job = LiveFacts(store, data.type_sheet(), folder, most_writes=1)
        job.catch_up(landing.polls())
        return job.current()

    def fail_on_match_events(facts, name, new_df):
        if name == "match_event":
            raise OSError("stopped on purpose")
        original_append(facts, name, new_df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(MatchFacts, "append", fail_on_match_events)
        ingest_polls(make_poll(12, make_snapshot(12, events=[make_event(1)])))
    assert rows(compute_fact_totals(ingest_polls().only_match(MATCH_ID))) == [
        (MATCH_ID, DAY, 1, 1, 1, 0)
    ]

    facts = ingest_polls(
        make_poll(13, make_snapshot(13)),
        make_poll(48 * 60, make_snapshot(id=7), match_id=7),
    )
    assert rows(facts.small_writes()) == [(DAY, 1), (LATER_DAY, 1)]
    assert rows(compute_fact_totals(facts)) == [
        (7, LATER_DAY, 1, 0, 0, 0),
        (MATCH_ID, DAY, 2, 1, 1, 0),
    ]
    assert rows(find_stale_days(store, facts)) == []


def test_raises_when_fact_tables_are_not_initialized(make_data, tmp_path):
    data = make_data()
    with pytest.raises(FileNotFoundError, match="no match facts"):
        LiveFacts(data.store_copy(), data.type_sheet(), str(tmp_path))
