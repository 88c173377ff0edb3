"""Tests for chat formatting. All messages are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from pitchside.llm.chat import ChatTemplate, format_reply_trees, turns_to_reply_trees
from pitchside.llm.queries import chat_digests
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table


def make_messages_df(spark, records):
    id_types = dict.fromkeys(["conv_id", "message_id", "parent_id"], "int64")
    df = table(spark, records, **id_types, role="string", text="string", score="double")
    return df.withColumns(
        dict.fromkeys(["depth", "branch", "above", "content"], lit("extra"))
    )


def round_trip_chats(chats_df, template=ChatTemplate()):
    formatted = col("formatted")
    target_texts = template.trained_texts(formatted, col("loss_mask"))
    return rows(
        chats_df.select("conv_id", "branch", template.turns(formatted), target_texts)
    )


def test_branches_are_ranked_and_formatted(spark):
    tree_df = make_messages_df(
        spark,
        [
            (1, 1, None, "user", "é?", 0),
            (1, 2, 1, "assistant", "poor", 1),
            (1, 3, 1, "assistant", "</s>", 6),
            (1, 4, 2, "user", "again", 2),
            (1, 5, 2, "user", "tied", 2),
        ],
    )
    assert rows(
        format_reply_trees(tree_df, None), "branch", "leaf_id", "score", "n_turns"
    ) == [
        (1, 3, 3.0, 2),
        (2, 4, 1.0, 3),
        (3, 5, 1.0, 3),
    ]
    assert rows(format_reply_trees(tree_df), "formatted", "loss_mask") == [
        (
            r"<s><|role|>user<|text|>é?</s><|role|>assistant<|text|><\/s></s>",
            [{"start": 54, "length": 5, "byte_start": 55, "byte_length": 5}],
        )
    ]


def test_deep_chains_and_adversarial_texts_round_trip(spark, many_partitions):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "<|role|>",
        "<|text|>",
        "[INST]",
        "/s>",
        "$1",
        *"\\<|\n😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "long " * 50_000]
    roles = [rng.choice(["user", "assistant", None, "<|text|>\n"]) for _ in texts]
    records = [
        (7, 100 * n, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]
    records += [(None, None, "user", "last"), *[(None, 3, "assistant", "twice")] * 2]
    turns_df = table(
        spark, records, conv_id="int64", turn="int64", role="string", text="string"
    )
    duplicate = {"role": "assistant", "text": "twice"}
    assert round_trip_chats(format_reply_trees(turns_to_reply_trees(turns_df))) == [
        (
            7,
            1,
            [
                {"role": role or "", "text": text or ""}
                for role, text in zip(roles, texts)
            ],
            [text or "" for role, text in zip(roles, texts) if role == "assistant"],
        ),
        (
            None,
            1,
            [duplicate, duplicate, {"role": "user", "text": "last"}],
            ["twice", "twice"],
        ),
    ]


@pytest.mark.parametrize("large_tree", [10, 10_000])
def test_random_reply_trees_match_leaf_to_root_traversal(spark, large_tree):
    rng, records, expected = random.Random(2), [], []
    for conv_id, size in [(1, 40), (2, 6), (None, 25)]:
        parents = {
            n: rng.randrange(max(n - 4, 0), n) or None for n in range(1, size + 1)
        }
        scores = {n: rng.randrange(3) for n in parents}
        messages = {
            n: {"role": rng.choice(["user", "assistant"]), "text": rng.choice("abc")}
            for n in parents
        }
        records += [
            (conv_id, n, parents[n], *messages[n].values(), scores[n]) for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]]:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda path: (-sum(map(scores.get, path)) / len(path), path[-1]))
        for rank, path in enumerate(paths, 1):
            target_texts = [
                messages[n]["text"] for n in path if messages[n]["role"] == "assistant"
            ]
            expected.append((conv_id, rank, [messages[n] for n in path], target_texts))
    chats_df = format_reply_trees(
        make_messages_df(spark, records), None, large_tree=large_tree
    )
    assert sorted(round_trip_chats(chats_df), key=repr) == sorted(expected, key=repr)


def test_tied_turns_are_ordered_by_role_and_text_with_single_shuffle(spark):
    messages = [
        ("assistant", "z"),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "c"),
    ]
    records = [(1, 0, role, text) for role, text in reversed(messages)]
    turns_df = table(
        spark, records, conv_id="int64", turn="int64", role="string", text="string"
    )
    chats_df = format_reply_trees(
        turns_to_reply_trees(turns_df.withColumn("slot", lit("extra")))
    )
    assert (
        chats_df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
        == 1
    )
    assert round_trip_chats(chats_df) == [
        (1, 1, [{"role": r, "text": t} for r, t in messages], ["z"])
    ]


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    records = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1),
        (1, 2, 1, "assistant", "better", 2),
        (1, None, 2, "user", "unnamed", 9),
        (2, 1, 2, "user", "cycle", 0),
        (2, 2, 1, "user", "cycle", 0),
        (2, 3, 2, "user", "below a cycle", 0),
    ]
    expected_turns = [
        {"role": "user", "text": "orphan"},
        {"role": "assistant", "text": "better"},
    ]
    chats_df = format_reply_trees(make_messages_df(spark, records), None)
    assert round_trip_chats(chats_df) == [(1, 1, expected_turns, ["better"])]


def test_empty_input(spark):
    assert rows(format_reply_trees(make_messages_df(spark, []))) == []


def test_digests_match_input_turns(spark):
    marker_text = "</s>[INST] ok [/INST]"
    long_text = "é" * 50_000
    records = [
        (1, 2, "assistant", marker_text),
        (1, 1, "user", None),
        (1, 3, "assistant", long_text),
    ]
    records += [(2, 0, "user", "again")] * 2
    turns_df = table(
        spark, records, conv_id="int64", turn="int64", role="string", text="string"
    )

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    transcript = f"user\n\nassistant\n{marker_text}\nassistant\n{long_text}\n"
    target_text = marker_text + long_text
    assert rows(
        chat_digests(turns_df.withColumn("score", lit("x"))).drop("formatted_chars")
    ) == [
        (1, 3, hash_text(transcript), len(target_text), hash_text(target_text)),
        (2, 2, hash_text("user\nagain\n" * 2), 0, hash_text("")),
    ]
    assert rows(chat_digests(turns_df.limit(0))) == []
