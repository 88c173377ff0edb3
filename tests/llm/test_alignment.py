import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchside.llm.alignment import (
    align_tokens,
    describe_alignments,
    compute_group_labels,
    count_links,
    explode_token_groups,
)
from pitchside.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, token_alignments
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

ARRAY_PAIR_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
)


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return str(tokenizer_dir / BYTE_TOKENIZER), str(tokenizer_dir / PIECE_MODEL)


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Return a reference aligner that ends a group at each byte boundary both tokenizers share."""
    a_tokenizer = Tokenizer.from_file(paths[0])
    b_tokenizer = SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[3:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.encode()
        )

    def group_tokens(text):
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
        b_ends = dict(zip(accumulate(len(get_piece_bytes(n)) for n in b_ids), b_ids))
        groups = [([], [])]
        for end in sorted({*a_ends, *b_ends}):
            for ids, ends in zip(groups[-1], (a_ends, b_ends)):
                ids += [ends[end]] if end in ends else []
            if end in a_ends and end in b_ends:
                groups.append(([], []))
        return groups[:-1]

    return group_tokens


def compute_expected_descriptions(docs):
    links = [
        Counter(pair for group in groups for pair in product(*group))
        for _, groups in docs
    ]
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_freqs = Counter()
    for (a_id, _), count in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], count)
    descriptions = Counter()
    for (doc_id, groups), doc_links in zip(docs, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        descriptions[
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_freqs[pair] == max_freqs[pair[0]]
            ),
            sum(n * doc_freqs[pair] for pair, n in doc_links.items()),
            serialized and sha256(serialized.encode()).hexdigest(),
        ] += 1
    return descriptions


def test_sample_documents_match_brute_force(spark, data_root, plain_groups):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = compute_expected_descriptions(
        [(doc["doc_id"], plain_groups(doc["text"])) for doc in docs]
    )
    assert (
        Counter(rows(token_alignments(spark, str(data_root / "sf0.001")))) == expected
    )


@pytest.mark.parametrize("frequent_pairs", [0, 40, 10**6])
def test_edge_cases_match_brute_force(
    spark, paths, plain_groups, many_partitions, frequent_pairs
):
    rng = random.Random(1)
    fragments = [
        *"aaeeinst   \n=-.0é漢🜁",
        "the",
        " " * 9,
        "----",
        "<s>",
        "<0x41>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a mark ▁ of pieces",
        " ".join(generate_words(1, 20_000)),
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    aligned_df = align_tokens(documents(spark, docs), *paths, packed=frequent_pairs > 0)
    summary_df = describe_alignments(aligned_df, frequent_pairs)
    expected = compute_expected_descriptions(
        [(doc_id, plain_groups(text)) for doc_id, text in docs]
    )
    assert Counter(rows(summary_df)) == expected


def test_handles_texts_without_tokens_and_empty_input(spark, paths):
    aligned_df = align_tokens(documents(spark, enumerate([None, "", "▁"])), *paths)
    assert rows(aligned_df) == [(n, [], [], [], []) for n in range(3)]
    assert rows(describe_alignments(aligned_df)) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in range(3)
    ]
    assert rows(describe_alignments(align_tokens(documents(spark, []), *paths))) == []


def test_group_spans_match_brute_force_and_source_bytes(spark, paths, plain_groups):
    texts = [*EDGE_CASE_TEXTS, "rare 🜁 bytes", " ".join(generate_words(1, 20_000))]
    docs = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    expected = Counter()
    a_tokenizer = Tokenizer.from_file(paths[0])
    for doc_id, text in docs:
        text_bytes = f" {text}".encode()
        a_start = 0
        b_start = 0
        start = 0
        for group_index, (a_ids, b_ids) in enumerate(plain_groups(text)):
            span = text_bytes[
                start : start + sum(len(a_tokenizer.id_to_token(n)) for n in a_ids)
            ]
            expected[
                repr((doc_id, group_index, a_start, a_ids, b_start, b_ids, start, span))
            ] += 1
            a_start = a_start + len(a_ids)
            b_start = b_start + len(b_ids)
            start += len(span)

    def collect_spans(records, packed):
        return rows(
            explode_token_groups(
                align_tokens(documents(spark, records), *paths, packed), paths[0]
            )
        )

    assert Counter(map(repr, collect_spans(docs, packed=True))) == expected
    assert (
        collect_spans([(1, None)], packed=False)
        == collect_spans([], packed=False)
        == []
    )


def test_alignment_is_symmetric(spark, paths):
    docs = documents(spark, [(1, "Untranslatable 12345 漢字")])
    swapped_df = align_tokens(docs, *paths[::-1]).select(
        "b_ids", "a_ids", "b_sizes", "a_sizes"
    )
    assert rows(align_tokens(docs, *paths).drop("doc_id")) == rows(swapped_df)


def test_group_labels_propagate_through_long_overlap_chain():
    a_ends = np.array([*range(2, 100_001, 2), 100_003])
    b_ends = np.array([*range(1, 100_000, 2), 100_000, 100_001, 100_003])
    a_labels, b_labels = compute_group_labels(a_ends, b_ends)
    assert a_labels.tolist() == [49_999] * 50_000 + [50_000]
    assert b_labels.tolist() == [49_999] * 50_001 + [50_000] * 2


def test_tied_pairs_are_all_marked_best_and_large_group_is_not_exploded(spark):
    group_size = 100_000
    aligned_df = spark.createDataFrame(
        [
            (1, [7, 7], [1, 2, 1], [1, 1], [2, 1]),
            (2, [7], [2, 3], [1], [2]),
            (3, [7] * group_size, [1] * group_size, [group_size], [group_size]),
        ],
        f"doc_id bigint, {ARRAY_PAIR_SCHEMA}",
    )
    assert rows(count_links(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
        (7, 3, 1, False),
    ]
    assert rows(
        describe_alignments(aligned_df), "doc_id", "n_links", "n_best", "count_sum"
    ) == [
        (1, 3, 3, 6),
        (2, 2, 1, 3),
        (3, group_size**2, group_size**2, 2 * group_size**2),
    ]
