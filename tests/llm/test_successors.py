from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr

from pitchside.llm.queries import fingerprint_similarities, fingerprints_with_next
from pitchside.llm.successors import with_next_row
from tests.compare import rows
from tests.llm.corpus import documents, generate_words

EDGE_CASE_IDS = [2**63 - 1, 9, 9, 9, 4, 4, -3, None, None]


@pytest.mark.parametrize(
    "ids", [[], [5], [None], EDGE_CASE_IDS, [n // 2 for n in range(999, 0, -1)]]
)
def test_next_row_uses_descending_id_order_and_wraps_around(
    spark, many_partitions, ids
):
    texts = [f"{index:04d}" for index in range(len(ids))]
    docs_df = documents(spark, list(zip(ids, texts))[::-1])
    expected = zip(ids, texts, texts[1:] + texts[:1])
    assert Counter(rows(with_next_row(docs_df, "text"))) == Counter(expected)


def test_similarities_preserve_rows_with_duplicate_or_null_ids(spark):
    long_text = " ".join(generate_words(1, 20_000))
    short_text = " ".join(generate_words(2, 50))
    docs_df = documents(
        spark,
        [
            (4, long_text),
            (3, long_text),
            (2, short_text),
            (2, short_text),
            (1, None),
            (None, ""),
        ],
    )
    versions_df = fingerprints_with_next(docs_df).withColumn("edited", col("next_text"))
    result_df = fingerprint_similarities(versions_df)
    assert rows(
        result_df, "doc_id", "n_chars", expr("near_next = 1"), "n_links", "class_id"
    ) == [
        (1, 0, True, 1, 1),
        (2, len(short_text), False, 1, 2),
        (2, len(short_text), True, 1, 2),
        (3, len(long_text), False, 1, 3),
        (4, len(long_text), True, 1, 3),
        (None, 0, False, 1, 1),
    ]
    assert rows(result_df.filter("near_edited <> near_next")) == []
    digest = sha256(short_text.encode()).hexdigest()
    assert rows(result_df.filter("doc_id = 3"), "edited_sha256") == [(digest,)]
    assert rows(fingerprint_similarities(versions_df.limit(0))) == []
