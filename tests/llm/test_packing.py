import random
import struct
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pitchside.llm.packing import (
    plan_best_fit,
    chunk_documents,
    pack_pieces,
    assemble_sequences,
    pad_sequences,
)
from pitchside.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table


def brute_force_best_fit(lengths, capacity):
    """Return sorted sequence lengths from best-fit decreasing, scanning all sequences per piece."""
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def compute_expected_pieces(tokenizer_dir, docs, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            chunk = ids[max(stop - capacity, 0) : stop]
            token_bytes = struct.pack(f"<{len(chunk)}I", *chunk)
            pieces.append(
                (doc_id, piece_index, stop - len(chunk), len(chunk), token_bytes)
            )
    return pieces


def get_sequence_lengths(packed_df):
    """Return sorted sequence lengths, asserting that sequence IDs and offsets are contiguous from 0."""
    lengths = []
    for sequence_id, placements in groupby(
        rows(packed_df, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for _, offset, length in placements:
            assert offset == lengths[-1]
            lengths[-1] += length
    return sorted(lengths)


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_plan_matches_brute_force_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(100):
        length_choices = rng.choices(range(1, capacity + 1), k=rng.randint(1, 12))
        lengths = rng.choices(length_choices, k=rng.randrange(150))
        loads = Counter()
        for placement in plan_best_fit(Counter(lengths), capacity):
            for i in range(placement.count // placement.each):
                assert loads[placement.first_sequence + i] == placement.offset
                loads[placement.first_sequence + i] += placement.each * placement.length
        assert sorted(loads.values()) == brute_force_best_fit(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    plan = plan_best_fit(counts, 2048)
    assert (
        sum(placement.count for placement in plan) == sum(counts.values())
        and len(plan) < 20_000
    )


def test_sample_document_packing_matches_brute_force(spark, data_root, tokenizer_dir):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    pieces = compute_expected_pieces(
        tokenizer_dir, zip(docs["doc_id"], docs["text"]), 2048
    )
    packed_df = packed_pieces(spark, str(data_root / "sf0.01"))
    assert rows(packed_df.drop("sequence_id", "offset")) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert get_sequence_lengths(packed_df) == brute_force_best_fit(
        [piece[3] for piece in pieces], 2048
    )


def test_edge_case_rows_round_trip_through_sequences(
    spark, tokenizer_dir, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 20_000)),
        *(" a" * n for n in (14, 15, 16, 31, 32)),
    ]
    docs = [*enumerate(texts), (None, "no id"), *[(3, "many times")] * 30]
    path = str(tokenizer_dir / BYTE_TOKENIZER)
    packed_df = pack_pieces(chunk_documents(documents(spark, docs), path, 0, 16), 16)
    pieces = compute_expected_pieces(tokenizer_dir, docs, 16)
    assert Counter(rows(packed_df.drop("sequence_id", "offset"))) == Counter(pieces)
    assert get_sequence_lengths(packed_df) == brute_force_best_fit(
        [piece[3] for piece in pieces], 16
    )
    unpacked_pieces = Counter(
        (
            segment["doc_id"],
            segment["piece"],
            ids[4 * segment["offset"] :][: 4 * segment["length"]],
        )
        for ids, segments in rows(
            assemble_sequences(packed_df), "token_ids", "segments"
        )
        for segment in segments
    )
    assert unpacked_pieces == Counter(
        (doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in pieces
    )


def test_packing_is_deterministic_per_seed_and_preserves_extra_columns(spark):
    records = [(n, 0, 5 if n % 3 else 1 + n % 7) for n in range(300)]
    pieces_df = table(
        spark, records, doc_id="int64", piece="int32", length="int32"
    ).selectExpr(
        "*",
        *(f"doc_id AS `{name}`" for name in ("row", "rank", "count", "offset", "a.b")),
    )
    packed_df = pack_pieces(pieces_df, 12)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert (
        rows(packed_df.filter("row <> doc_id OR rank <> doc_id OR `a.b` <> doc_id"))
        == []
    )
    assert get_sequence_lengths(packed_df) == brute_force_best_fit(
        [length for _, _, length in records], 12
    )
    assert rows(pack_pieces(pieces_df.repartition(7), 12)) == rows(packed_df)
    assert rows(pack_pieces(pieces_df, 12, seed=1)) != rows(packed_df)
    with pytest.raises(ValueError, match="1 to 6 ids"):
        pack_pieces(pieces_df, 6)


def test_padding_resets_position_ids_for_each_piece(spark):
    token_ids = [[5, 6, 7, 0], [8, 0], [9, 9, 0]]
    records = [
        (n, 0, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for n, ids in enumerate(token_ids)
    ]
    pieces_df = table(
        spark,
        records,
        doc_id="int64",
        piece="int32",
        length="int64",
        token_ids="binary",
    )
    sequences_df = assemble_sequences(pack_pieces(pieces_df, 6))
    nulls_df = spark.range(2).toDF("lengths")
    assert rows(
        pad_sequences(sequences_df.unionByName(nulls_df, True), 6, pad_id=9)
    ) == [
        (0, [5, 6, 7, 0, 8, 0], [0, 1, 2, 3, 0, 1], [1, 1, 1, 1, 2, 2]),
        (1, [9, 9, 0, 9, 9, 9], [0, 1, 2, 0, 0, 0], [1, 1, 1, 0, 0, 0]),
        *[(None, [9] * 6, [0] * 6, [0] * 6)] * 2,
    ]
    long_sequences_df = pad_sequences(sequences_df.coalesce(1), 600_000, pad_id=1)
    assert rows(long_sequences_df.selectExpr("size(input_ids)", "input_ids[3]")) == [
        (600_000, 0),
        (600_000, 1),
    ]
    with pytest.raises(Exception, match="6 ids does not fit into 5"):
        rows(pad_sequences(sequences_df, 5, pad_id=0))


def test_handles_empty_input(spark, tokenizer_dir):
    pieces_df = chunk_documents(
        documents(spark, []), str(tokenizer_dir / BYTE_TOKENIZER), 0, 8
    )
    sequences_df = assemble_sequences(pack_pieces(pieces_df, 8))
    assert rows(sequences_df) == rows(pad_sequences(sequences_df, 8, pad_id=0)) == []
