"""Corpus pipeline: filter toxic documents, deduplicate, mix sources and tokenize into shards.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve their input columns, whatever their names; mixing adds two more. Every stage handles
very long texts without truncation, allows null ids, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, struct

from pitchside.core.scratch import new_scratch_path
from pitchside.llm import queries
from pitchside.llm.exact_dedup import drop_exact_duplicates
from pitchside.llm.near_dedup import drop_near_duplicates
from pitchside.llm.pieces import encode_pieces
from pitchside.llm.steps import scratch
from pitchside.llm.toxicity import drop_toxic

SHARD_POSITION_COLUMNS = ("shard", "place")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labelled documents in `sf_dir`.

    Null and empty texts are non-toxic. Duplicate rows get the same classification.
    """
    return drop_toxic(docs, queries.train_lexicon(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id.

    Null text is treated as empty text. Fully duplicated rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null, empty and blank texts are duplicates of each other. Fully duplicated rows are reduced
    to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Each sample gets a `shard` and a zero-based position in that shard, `place`, overwriting any
    columns with those names. Texts without words are never sampled, null is treated as its own
    source, and duplicate rows count separately.
    """
    return queries.build_standard_mix(docs, whole_documents=True).documents(
        *SHARD_POSITION_COLUMNS
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each sample as token ids and verify that they decode to the original text.

    A document is encoded once, however often it was sampled. `shard` and `place` are preserved, or
    null if missing from the input. Null and empty texts produce no token ids.
    """
    position = struct(
        *(
            c if c in docs.columns else expr(f"bigint(NULL) AS {c}")
            for c in SHARD_POSITION_COLUMNS
        )
    )
    unique_docs = docs.groupBy("doc_id", "text").agg(
        collect_list(position).alias("uses")
    )
    encoded_df = encode_pieces(
        unique_docs,
        queries.resolve_tokenizer_path(queries.PIECE_MODEL),
        carried=["uses"],
    )
    return encoded_df.select("*", inline("uses")).drop("uses")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared scratch directory. Only the final
    output is retained, partitioned by `shard` with one file per shard, sorted by `place`.
    """
    *preprocessing_stages, (_, encode) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "corpus")
    with scratch(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        encoded_df = encode(spark, docs, sf_dir)
        sharded_df = encoded_df.repartition("shard").sortWithinPartitions(
            *SHARD_POSITION_COLUMNS
        )
        sharded_df.write.partitionBy("shard").parquet(output_path)
    return (
        spark.read.schema(encoded_df.schema)
        .parquet(output_path)
        .select(encoded_df.columns)
    )
