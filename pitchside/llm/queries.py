"""Queries that run the operators with production settings, given a session and a data folder.

The folder contains `documents.parquet` and `labels.parquet`. Tokenizer files are loaded from
`tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
)

from pitchside.core.scratch import checkpointed, new_scratch_path
from pitchside.core.skew import join_summary
from pitchside.llm.alignment import align_tokens, describe_alignments
from pitchside.llm.chat import ChatTemplate, format_reply_trees, turns_to_reply_trees
from pitchside.llm.exact_dedup import find_exact_duplicates
from pitchside.llm.lexicon import Lexicon
from pitchside.llm.line_dedup import remove_repeated_lines
from pitchside.llm.mixing import DataMix, cycled_weights, mix_sources
from pitchside.llm.near_dedup import find_near_duplicates
from pitchside.llm.negatives import mine_hard_negatives
from pitchside.llm.packing import chunk_documents, pack_pieces
from pitchside.llm.pieces import encode_pieces
from pitchside.llm.simhash import fingerprint, hamming_similarity, cluster_fingerprints
from pitchside.llm.steps import WORD_PATTERN, scratch, select_texts
from pitchside.llm.substring_dedup import remove_repeated_passages
from pitchside.llm.successors import with_next_row
from pitchside.llm.token_files import read_token_files, write_token_files
from pitchside.llm.toxicity import learn_lexicon, score_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 0
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    train_labels_df = read_table(spark, folder, "labels").filter(~held_out())
    return learn_lexicon(read_table(spark, folder, "documents"), train_labels_df)


def build_standard_mix(docs: DataFrame, whole_documents: bool) -> DataMix:
    """Mix sources to 1.5x the word count, with weights 3, 1, 2, 3, ... and at most two epochs each."""
    return mix_sources(
        docs,
        cycled_weights([3, 1, 2]),
        scale=1.5,
        max_epochs=2,
        whole_documents=whole_documents,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, meeting every target exactly."""
    usage_df = build_standard_mix(
        read_table(spark, folder, "documents"), whole_documents=False
    ).usage()
    return usage_df.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def novel_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the ids decode to its text."""
    docs = read_table(spark, folder, "documents")
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def fingerprints_with_next(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `fingerprint`, plus the next document's text and fingerprint."""
    fingerprints_df = select_texts(docs).withColumn("fingerprint", fingerprint("text"))
    return with_next_row(fingerprints_df, "text", "fingerprint")


def fingerprint_similarities(versions_df: DataFrame) -> DataFrame:
    """Compute each text's SimHash similarity to its `edited` version and to the next document.

    `versions_df` is the output of `fingerprints_with_next` plus an `edited` column, where null is
    treated as empty. `n_links` and `class_id` come from clustering fingerprints within Hamming
    distance 3. Returns one row per input row, regardless of id.
    """
    with scratch(versions_df.sparkSession):
        fingerprints_df = checkpointed(
            versions_df.select(
                "doc_id",
                length("text").cast("bigint").alias("n_chars"),
                expr("sha2(coalesce(edited, ''), 256) AS edited_sha256"),
                "fingerprint",
                fingerprint("edited").alias("edited_fingerprint"),
                "next_fingerprint",
            )
        )
    clusters_df = cluster_fingerprints(fingerprints_df).drop("doc_id").distinct()
    fingerprint_col = col("fingerprint")
    return join_summary(fingerprints_df, clusters_df, ["fingerprint"]).select(
        *fingerprints_df.columns[:3],
        *(
            lower(lpad(F.hex(name), 16, "0")).alias(name)
            for name in fingerprints_df.columns[3:5]
        ),
        hamming_similarity(fingerprint_col, col("edited_fingerprint")).alias(
            "near_edited"
        ),
        hamming_similarity(fingerprint_col, col("next_fingerprint")).alias("near_next"),
        "n_links",
        "class_id",
    )


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text its loss mask selects.

    `turns_df` has `conv_id`, `turn`, `role` and `text`. Null text is treated as empty. Duplicate
    rows and identical turns are retained. Empty input returns an empty DataFrame.
    """
    template = ChatTemplate()
    formatted_col = col("formatted")
    parsed_df = format_reply_trees(turns_to_reply_trees(turns_df), 1, template).select(
        "conv_id",
        template.turns(formatted_col).alias("turns"),
        array_join(template.trained_texts(formatted_col, col("loss_mask")), "").alias(
            "trained"
        ),
        length(formatted_col).cast("bigint").alias("formatted_chars"),
    )
    serialized_turns_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns_sql}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels outside the holdout set."""
    scores_df = score_toxicity(
        read_table(spark, folder, "documents"), train_lexicon(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def token_file_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and CRC-32."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def novel_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    remaining_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how typical that is."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    docs = read_table(spark, folder, "documents")
    return describe_alignments(align_tokens(docs, *tokenizer_paths, packed=True))


def mine_standard_negatives(embeddings_df: DataFrame) -> DataFrame:
    """For each id divisible by 100, mine five positives with five hard negatives at 80-100%."""
    return mine_hard_negatives(embeddings_df, col("vec_id") % 100 == 0)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences; return each chunk's position and CRC-32."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks_df = chunk_documents(
        docs, tokenizer_path, END_OF_PACKED_DOCUMENT, SEQUENCE_LENGTH
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksums_df, SEQUENCE_LENGTH)
