from collections import Counter
from hashlib import sha256

import pytest

from pitchside.llm.definitions import EXACT_COPY_GROUPS_SQL
from pitchside.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    ignoring_case_and_spacing,
)
from pitchside.llm.queries import exact_copy_groups
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_duplicate_groups_match_reference_sql(spark, data_root, many_partitions):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        exact_copy_groups(spark, str(data_dir)), EXACT_COPY_GROUPS_SQL, data_dir
    )


@pytest.mark.parametrize("rows_at_once", [1, 10, 1 << 18])
def test_duplicates_are_grouped_across_ranges_and_batches(
    spark, many_partitions, settings, monkeypatch, rows_at_once
):
    monkeypatch.setattr("pitchside.llm.exact_dedup._ROWS_AT_ONCE", rows_at_once)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    prefix = "the same start " * 20_000
    texts = (
        ["hot"] * 150
        + EDGE_CASE_TEXTS * 2
        + [prefix + "a", prefix + "b", prefix + "a", "hot ", "Hot"]
    )
    coalesced_texts = [text or "" for text in texts]
    group_sizes = Counter(coalesced_texts)
    assert rows(find_exact_duplicates(documents(spark, enumerate(texts)))) == [
        (
            n,
            keep_id := coalesced_texts.index(text),
            group_sizes[text],
            keep_id == n,
            sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(coalesced_texts)
    ]


def test_normalises_text_and_keeps_largest_id(spark):
    docs = documents(spark, [(1, " A\u00a0 b"), (2, "a b\n"), (3, "ab"), (None, "A B")])
    groups_df = find_exact_duplicates(docs, ignoring_case_and_spacing, keep="largest")
    assert rows(groups_df, "doc_id", "keep_id", "kept") == [
        (1, 2, False),
        (2, 2, True),
        (3, 3, True),
        (None, 2, False),
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, many_partitions):
    edge_cases = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, edge_cases)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, None),
        (None, "c"),
    ]


def test_empty_input(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
    assert rows(drop_exact_duplicates(documents(spark, []))) == []
