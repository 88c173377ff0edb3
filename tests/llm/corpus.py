"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "  two  spaces \r\n\r\n and\ta tab ",
    "no\u00a0break \u00a0 \u2003wide\u0085",
    "Ünïcödé 漢字かな 😀😀 e\u0301 \x00 nul",
    "it's 12,345.6 <|endoftext|>  <|endoftext|> </s> \\ 'll",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row block shard size text_sha256 score kept label node place line lines source_rank "
    "copies content digest bytes words number fingerprint n_words a.b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], **dtypes: str) -> DataFrame:
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in dtypes.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(dtypes, r)) for r in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) plus extra columns to test name collisions."""
    docs = table(spark, rows, doc_id="int64", text="string", source="string")
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijé", k=rng.randint(2, 9))) for _ in range(n_words)
    ]


def apply_word_edits(words: list[str], seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for replacement in generate_words(seed + 10**6, n_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
