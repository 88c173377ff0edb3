from pitchside.plans.streams import stream_event_repairs
from tests.builders import after_kick_off, make_event, make_poll, make_snapshot
from tests.compare import rows


def test_late_arriving_earlier_snapshot_emits_retract_and_add(spark, make_data):
    def make_event_poll(poll_id, minute, *events):
        return make_poll(
            poll_id,
            make_snapshot(minute, events=events),
            fetched_at=after_kick_off(minute),
        )

    landed_polls = [
        make_event_poll(1, 20, make_event(5), make_event(5, player_id=9)),
        make_event_poll(2, 21, make_event(5), make_event(6)),
        *[make_event_poll(3, 13, make_event(5, player_id=None))] * 2,
        make_event_poll(4, 13, make_event(5)),
        make_event_poll(5, 15, make_event(5)),
        make_event_poll(6, 12, make_event(5), make_event(None)),
    ]
    changelog_df = stream_event_repairs(
        spark, make_data(poll_response=landed_polls).path
    )
    assert rows(changelog_df.drop("match_id", "half", "team_id", "event_type_id")) == [
        (5, 1, "add", 1, 1, 20, 7),
        (5, 2, "retract", 3, 1, 20, 7),
        (5, 3, "add", 3, 3, 13, None),
        (5, 4, "retract", 6, 3, 13, None),
        (5, 5, "add", 6, 6, 12, 7),
        (6, 1, "add", 2, 2, 21, 7),
    ]
