"""A small randomized dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed response bodies are intentional. Values come from small
ranges so that ties, duplicates and collisions are common. The data is skewed: the first match
holds a third of the rows.
"""

from __future__ import annotations

import json
import random
from tests import builders as b

# Include IDs that exceed 32 bits and a negative ID.
_TEAM_IDS = [-3, 1, 2, 3, 4, 5_000_000_000]
_STORED_MATCH_IDS = [6_000_000_000 + number for number in range(40)]
_NEW_MATCH_IDS = [7, 8, 9]
_POLLED_MATCH_IDS = [
    *_STORED_MATCH_IDS[:1] * 4,
    *_STORED_MATCH_IDS[1:5],
    _STORED_MATCH_IDS[-1],
    7,
    8,
    99,
]
_PLAYER_IDS = range(1, 15)
_NAMES = ["Ünal", "ünal", "", " Pad ", "A - B", "<b>&'", "\U0001f3c6" * 50, "～"]
_REQUIRED_KEYS = ["id", "league_id", "season_id", "starting_at", "participants"]
_TIMES = [
    *["2025-06-07 19:00:00", "2025-06-07 23:59:59"] * 6,
    "2025-06-08 00:00:00",
    "2025-06-07T21:00:00+02:00",
    "2025-06-07T18:29:30.5-00:30",
    "2025-06-07T19:00Z",
    "2025-06-07",
    "2025-02-30 19:00:00",
    "2025-06-07 24:00:00",
    "2025-6-7 19:00:00",
    "2025-06-07 19:00:00\n",
    None,
]
_UNUSABLE_BODIES = [
    None,
    "",
    " \n",
    "{ }",
    "[]",
    '"later"',
    '{"data": null}',
    '{"data": []}',
    '{"data": {}}',
    '{"data": 5, "rate_limit": {"calls_left": -1}}',
    '{"data": "{\\"id\\": 7}"}',
    '{"rate_limit": {"calls_left": 0}}',
    "{'data': {'id': 7}}",
]
