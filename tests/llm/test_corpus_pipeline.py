from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from pitchside.llm import queries
from pitchside.llm.mixing import mix_sources
from tests.compare import rows
from tests.llm.corpus import documents, apply_word_edits, generate_words, table


def write_corpus(spark, data_dir, docs, labels):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, doc_id="int64", toxic="int32").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_docs = [
        (n, apply_word_edits(generate_words(n, 200), n, 0), "web") for n in range(20)
    ]
    # A synthetic toxic text, an exact duplicate and a near duplicate.
    bad_texts = [
        "you stupid idiot",
        clean_docs[0][1],
        apply_word_edits(generate_words(1, 200), 1, 1),
    ]
    bad_docs = [(n, text, "web") for n, text in enumerate(bad_texts, 20)]
    edge_cases = [
        clean_docs[2],
        (None, apply_word_edits(generate_words(30, 20_000), 1, 0), "web"),
        (23, None),
        (24, "", "web"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_docs + bad_docs + edge_cases,
        [(0, 0), (20, 1), (3, None)],
    )
    result = rows(corpus_pipeline.run(spark, data_dir), "doc_id", "round_trip")
    doc_counts = Counter(doc_id for doc_id, _ in result)
    assert set(doc_counts) == {*range(20), None}
    assert set(doc_counts.values()) == {1, 2}
    assert all(round_trip for _, round_trip in result)


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []


def test_shards_are_deterministic_and_documents_are_encoded_once(
    spark, tmp_path, monkeypatch
):
    original_encode = corpus_pipeline.encode_pieces
    encoded_counts = []

    def encode_spy(docs, *args, **kwargs):
        encoded_counts.append(docs.count())
        return original_encode(docs, *args, **kwargs)

    monkeypatch.setattr(corpus_pipeline, "encode_pieces", encode_spy)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    mix_into_small_shards = partial(mix_sources, block_words=20, shard_blocks=15)
    monkeypatch.setattr(queries, "mix_sources", mix_into_small_shards)
    data_dir = write_corpus(
        spark, tmp_path, [(n, " ".join(generate_words(n, 20))) for n in range(40)], []
    )
    first_df, second_df = (corpus_pipeline.run(spark, data_dir) for _ in range(2))
    assert rows(first_df, "shard", "place") == [
        (shard, n) for shard in range(4) for n in range(15)
    ]
    assert rows(first_df) == rows(second_df) and len(first_df.inputFiles()) == 4
    assert encoded_counts == [40, 40]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [1, 2, 3, 4, 4, None]),
        ("exact_dedup", [1, 3, 4, None]),
        ("near_dedup", [1, 4, None]),
        ("mix_sources", [4, 4, 4, 4, None]),
        ("sentence_pieces", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept):
    edge_cases = [(1, None), (2, ""), (3, " \n"), *[(4, "twice", "web")] * 2]
    docs = documents(spark, [*edge_cases, (None, " ".join(generate_words(1, 20_000)))])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(spark, tmp_path, [], [])
    )
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == kept
    assert name == "sentence_pieces" or result.columns == docs.columns
