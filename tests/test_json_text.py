import json
import random

import pytest

from pitchside.functions.json_text import (
    iter_elements,
    parse_members,
    build_json_object,
)


def make_random_json(rng, depth):
    """Generate a random JSON value whose strings contain brackets, quotes and escape characters."""

    def make_string():
        return "".join(rng.choices('[]{}",:\\ \naé😀', k=rng.randrange(4)))

    kind = rng.randrange(4 if depth else 2)
    indices = range(rng.randrange(4))
    if kind < 2:
        return (
            make_string() if kind else rng.choice([None, True, -1.5e-30, 1e30, 10**30])
        )
    values = [make_random_json(rng, depth - 1) for _ in indices]
    return values if kind == 2 else {make_string(): value for value in values}


@pytest.mark.parametrize(
    "style", [{"separators": ",:"}, {"indent": 1, "ensure_ascii": False}]
)
def test_array_and_object_splitting_matches_json_decoder(style):
    rng = random.Random(1)
    for _ in range(2000):
        values = [make_random_json(rng, 4) for _ in range(rng.randrange(4))]
        assert (
            list(map(json.loads, iter_elements(json.dumps(values, **style)))) == values
        )
        json_object = {str(make_random_json(rng, 0)): value for value in values}
        pairs = parse_members(f" {json.dumps(json_object, **style)} ")
        assert [(key, json.loads(value)) for key, value in pairs] == list(
            json_object.items()
        )
        assert json.loads(build_json_object(pairs)) == json_object


def test_parse_members_returns_raw_values_without_decoding(monkeypatch):
    monkeypatch.delattr(json.JSONDecoder, "raw_decode")
    assert parse_members('{"a": [{"b": 1.50}, "]"], "a": 1e2}') == [
        ("a", '[{"b": 1.50}, "]"]'),
        ("a", "1e2"),
    ]
