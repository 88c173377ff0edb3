import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pitchside.llm.queries import BYTE_TOKENIZER, token_file_checksums
from pitchside.llm.token_files import read_ids, read_token_files, write_token_files
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def compute_expected_rows(path, docs):
    tokenizer = Tokenizer.from_file(str(path))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(docs, starts, encoded_docs)
    ]


def test_checksums_match_reference_tokenizer(
    spark, data_root, tokenizer_dir, many_partitions
):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    expected = compute_expected_rows(
        tokenizer_dir / BYTE_TOKENIZER, list(zip(docs["doc_id"], docs["text"]))
    )
    assert rows(token_file_checksums(spark, str(data_dir))) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]


@pytest.mark.parametrize(
    ("name", "plane_bits"),
    [(BYTE_TOKENIZER, 8), (BYTE_TOKENIZER, 1), ("word_bpe_49k.json", 8)],
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizer_dir, many_partitions, name, plane_bits
):
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u3000",
        "a",
        "'s",
        "é",
        *"7—.,<",
        "<|endoftext|>",
    ]
    random_texts = map("".join, np.random.default_rng(1).choice(fragments, (400, 9)))
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 20_000)), *random_texts]
    docs = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "last")]
    path = tokenizer_dir / name
    output_dir = str(tmp_path)
    write_options = {"plane_bits": plane_bits, "chunk_ids": 1001, "file_ids": 500}
    write_token_files(
        documents(spark, docs[::-1]), output_dir, str(path), 2, **write_options
    )
    expected = compute_expected_rows(path, docs)
    assert rows(read_token_files(spark, output_dir)) == expected

    token_stream = [token_id for *_, ids in expected for token_id in ids]
    manifest = pq.read_table(tmp_path / "manifest").to_pylist()
    assert len(manifest) > 5
    for entry in manifest:
        start = entry["n_ids"] // 3
        stop = entry["n_ids"] // 2
        with open(tmp_path / "data" / entry["file"], "rb") as file:
            assert (
                read_ids(file, start, stop).tolist()
                == token_stream[entry["start"] :][start:stop]
            )


def test_trailing_tokens_do_not_depend_on_next_document(spark, tmp_path, tokenizer_dir):
    # Add a synthetic token for two consecutive spaces to the tokenizer.
    config = json.loads(
        Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER)).to_str()
    )
    config["model"]["vocab"]["ĠĠ"] = len(config["model"]["vocab"])
    config["model"]["merges"].append(["Ġ", "Ġ"])
    path = tmp_path / "tokenizer.json"
    docs = [(1, "a  "), (2, "b")]
    path.write_text(json.dumps(config))
    write_token_files(documents(spark, docs), str(tmp_path), str(path), 2)
    assert rows(read_token_files(spark, str(tmp_path))) == compute_expected_rows(
        path, docs
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, tokenizer_dir):
    args = documents(spark, []), str(tmp_path), str(tokenizer_dir / BYTE_TOKENIZER), 2
    write_token_files(*args)
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
