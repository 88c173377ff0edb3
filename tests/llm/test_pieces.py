import os
import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from pitchside.llm.pieces import _common_prefix_lengths, decode_pieces, encode_pieces
from pitchside.llm.queries import PIECE_MODEL, sentence_pieces
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def make_unigram_model(scores, kind=1):
    """Serialize a synthetic SentencePiece model: the unknown piece followed by the scored pieces."""

    def serialize_piece(text, score, kind):
        body = b"\n%c%s\x15%s\x18%c" % (len(text), text, struct.pack("<f", score), kind)
        return b"\n%c%s" % (len(body), body)

    return serialize_piece(b"<unk>", 0, 2) + b"".join(
        serialize_piece(t.encode(), s, kind) for t, s in scores.items()
    )


def test_common_prefix_lengths_match_brute_force():
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("aé🜁", k=rng.randint(1, 7))) for _ in range(900)}
    )
    expected = [len(os.path.commonprefix(pair)) for pair in zip(["", *words], words)]
    assert _common_prefix_lengths(words) == expected


def test_sample_document_token_ids_match_sentencepiece(spark, data_root, tokenizer_dir):
    processor = SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_MODEL))
    docs = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    assert rows(sentence_pieces(spark, str(data_root / "sf0.001"))) == [
        (doc["doc_id"], ids := processor.encode(doc["text"]), len(ids), True)
        for doc in docs
    ]


def test_edge_case_texts_match_sentencepiece_and_round_trip(
    spark, tokenizer_dir, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    path = str(tokenizer_dir / PIECE_MODEL)
    rng = random.Random(1)
    fragments = [*"aaeeinst   \n=-.0é漢🜁", "the", " " * 9, "----"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "".join(generate_words(1, 20_000))]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), path)
    non_null_texts = [text or "" for text in texts]
    expected = SentencePieceProcessor(model_file=path).encode(non_null_texts)
    assert rows(encoded_df, "doc_id", "token_ids") == list(enumerate(expected))
    assert rows(decode_pieces(encoded_df, path)) == list(enumerate(non_null_texts))


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(2)
    subwords = ["a", "b", "c", "d", "ab", "bc", "cd", "abc", "bcd", "ad"]
    pieces = ["▁", *subwords, *("▁" + subword for subword in subwords)]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    texts = ["".join(rng.choices([*subwords, " ", "z"], k=12)) for _ in range(300)]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), str(path))
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert rows(encoded_df, "doc_id", "token_ids") == list(enumerate(expected))


def test_reads_model_type_from_model_file(spark, tmp_path):
    scores = {"▁": -5.0, "a": -5.0, "b": -5.0, "c": -5.0, "▁abc": -1.0}
    docs_df = documents(spark, [(1, "abc")])
    path = tmp_path / "whole_numbers.model"
    path.write_bytes(make_unigram_model(scores))
    unchecked_df = encode_pieces(docs_df, str(path), carried=["size"], check=False)
    assert rows(unchecked_df) == [(1, [5], 1, None, "extra")]
    path.write_bytes(make_unigram_model(scores, kind=4))
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(docs_df, str(path))


def test_handles_edge_case_ids_and_empty_input(spark, tokenizer_dir):
    path = str(tokenizer_dir / PIECE_MODEL)
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a▁a")])
    duplicate_rows = [(1, [264], 1, True)] * 2
    assert rows(encode_pieces(docs_df, path)) == [
        *duplicate_rows,
        (None, [264, 264], 2, False),
    ]
    records = [(1, None), (2, [1, 264, 2, 258, None, 99_999])]
    edge_case_df = spark.createDataFrame(records, "doc_id int, token_ids array<int>")
    assert rows(decode_pieces(edge_case_df, path)) == [(1, ""), (2, "a� ⁇  ⁇ ")]
    assert rows(decode_pieces(encode_pieces(documents(spark, []), path), path)) == []
