"""Mix data sources by target weight and distribute the result across shuffled shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitchside.core.ordering import nulls_last, add_row_numbers
from pitchside.core.scratch import checkpointed, checkpoint_with_metrics
from pitchside.llm.expressions import sample_hypergeometric, let, permute_index
from pitchside.llm.steps import (
    WORD_PATTERN,
    broadcast_if_small,
    to_keyed_rows,
    row_key,
    scratch,
    select_texts,
)

SOURCES_PER_BUNDLE = 256
_DOCUMENTS_PER_CHUNK = 1024
_LEVELS_PER_SHUFFLE = 6


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a weight column by looking up the source name. A `None` key matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(default))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return get(lit(list(weights)), (col("source_rank") % len(weights)).cast("int"))


@dataclass(frozen=True)
class DataMix:
    """A sampling and sharding plan for `docs`.

    `sources` has one row per source, `sizes` one per document, and `draws` one per sampled
    occurrence of a document. `quotas` holds the number of `blocks` per source and `shard`.
    """

    docs: DataFrame
    sources: DataFrame
    sizes: DataFrame
    quotas: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        doc_usage = self.draws.groupBy("number").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return (
            _join_sources(self.sizes, self.sources)
            .join(doc_usage, "number", "left")
            .selectExpr(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
                "coalesce(shards, array()) AS shards",
            )
        )

    def documents(
        self, shard_column: str | None = None, position_column: str | None = None
    ) -> DataFrame:
        """Return one row of `docs` per draw, partitioned by shard and shuffled within each shard.

        If given, `shard_column` and `position_column` name output columns for the row's shard and
        its zero-based position in that shard.
        """
        sampled_rows = self.draws.join(
            to_keyed_rows(self.docs).dropDuplicates(["key"]), "key"
        )
        words = regexp_extract_all("row.text", lit(rf"{WORD_PATTERN}\s*"), 0)
        truncated = array_join(F.slice(words, 1, col("words").cast("int")), "")
        text = when(col("words") < col("size"), truncated).otherwise(col("row.text"))
        row = col("row").withField("text", text)
        num_partitions = int(
            sampled_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        assigned = sampled_rows.select(
            col("shard").cast("int"), "place", row.alias("row")
        )
        position = row_number().over(Window.partitionBy("shard").orderBy("place")) - 1
        shards = assigned.repartitionById(num_partitions, "shard").sortWithinPartitions(
            "shard", "place"
        )
        output_row = col("row")
        for name, value in ((shard_column, col("shard")), (position_column, position)):
            output_row = (
                output_row.withField(name, value.cast("bigint")) if name else output_row
            )
        return shards.select(output_row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    whole_documents: bool = True,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> DataMix:
    """Plan a mix of `scale` times the word count of `docs`, allocated to each `source` by `weight`.

    Each source is capped at `max_epochs` times its word count, and any shortfall is redistributed
    to the other sources by weight. A source is read in a random order, repeating until it reaches
    its target. The last document is included if at least half of it fits, or is truncated to fit
    if `whole_documents` is false.

    Each source's sample is split into blocks of `block_words`, and a document belongs to the block
    it starts in. Blocks are spread evenly across shards, at most `shard_blocks` per shard.
    Per-source quotas come from recursively bisecting the shards, with one multivariate
    hypergeometric draw per split. This matches the distribution of a global shuffle while meeting
    every quota exactly. Each shard then takes a disjoint range of every source's permuted blocks.

    The result is deterministic for the given rows and `seed`. Null is treated as a regular source.
    Null and blank texts have no words and are never sampled, and duplicate rows count as separate
    documents. Null and negative weights count as zero. Very long texts are not split. Empty input
    produces empty output.
    """
    with scratch(docs.sparkSession):
        sizes = checkpointed(
            select_texts(docs, row_key(docs), col("source")).select(
                "key",
                "source",
                regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size"),
                xxhash64(lit(seed), "doc_id", "text").alias("luck"),
                monotonically_increasing_id().alias("number"),
            )
        )
        targets = _compute_source_targets(sizes, weight, scale, max_epochs, block_words)
        sources, metrics = checkpoint_with_metrics(
            targets, count="count(*)", blocks="sum(source_blocks)"
        )
        quotas = checkpointed(
            split_quotas(sources, metrics["blocks"] or 0, shard_blocks, seed)
        )

    sources = broadcast_if_small(sources, metrics["count"])
    whole_sql = "if(2 * at + size <= 2 * quota, size, 0)"
    truncated_sql = "least(size, quota - at)"
    word_count_sql = whole_sql if whole_documents else truncated_sql
    slot_sql = permute_index(
        f"at DIV {block_words}", "source_blocks", f"{seed}, source_rank"
    )
    samples = (
        _with_word_offsets(
            _join_sources(sizes, sources).filter("size > 0 AND quota > 0")
        )
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) DIV source_size))"))
        .withColumn("at", expr("start + epoch * source_size"))
        .selectExpr(
            "number",
            "key",
            "size",
            "source_rank",
            f"{word_count_sql} AS words",
            f"{slot_sql} AS slot",
            "xxhash64(luck, at) AS place",
        )
        .filter("words > 0")
    )
    slots = quotas.selectExpr(
        "shard",
        "source_rank",
        "explode(sequence(first_slot, first_slot + blocks - 1)) AS slot",
    )
    # Force a sort-merge join: Catalyst estimates the exploded slots to be as small as the quotas
    # and would broadcast them.
    draws = samples.join(slots.hint("merge"), ["source_rank", "slot"])
    return DataMix(docs, sources, sizes, quotas, draws)


def split_quotas(
    sources: DataFrame, total_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Distribute the `source_blocks`, which sum to `total_blocks`, across evenly sized shards.

    Shards are bisected into a tree whose nodes are shard ranges. A node has one row per `bundle` of
    sources, holding each source's slot range in those shards. Bundles also form a tree: a draw is
    split across bundles first and then within each, which has the same distribution as a single
    draw over all sources.
    """
    num_shards = max(1, -(-total_blocks // shard_blocks))
    blocks_per_shard, remainder = divmod(total_blocks, num_shards)
    max_rank = sources.agg(F.max("source_rank")).first()[0] or 0
    midpoint = "((low + high + 1) DIV 2)"

    def block_offset_sql(shard: str) -> str:
        return f"({blocks_per_shard}L * {shard} + least({shard}, {remainder}))"

    def group_into_bundles(members: DataFrame, *fields: str) -> DataFrame:
        bundles = members.groupBy(
            "low", "high", expr(f"rank DIV {SOURCES_PER_BUNDLE} AS bundle")
        )
        return bundles.agg(
            sort_array(collect_list(struct("rank", *fields))).alias("quotas")
        )

    def sample_left_half(nodes: DataFrame, tier: int) -> DataFrame:
        """Add `taken`: the number of blocks of each quota drawn for the left half of the shards."""
        nodes = nodes.withColumn(
            "blocks", expr("aggregate(quotas, 0L, (n, q) -> n + q.blocks)")
        )
        if max_rank < SOURCES_PER_BUNDLE**tier:
            nodes = nodes.withColumn(
                "draws",
                expr(f"{block_offset_sql(midpoint)} - {block_offset_sql('low')}"),
            )
        else:
            members = nodes.withColumnRenamed("bundle", "rank")
            parents = sample_left_half(group_into_bundles(members, "blocks"), tier + 1)
            bundle_draws_sql = (
                "inline(arrays_zip(quotas.rank, taken)) AS (bundle, draws)"
            )
            nodes = nodes.join(
                parents.selectExpr("low", "high", bundle_draws_sql),
                ["low", "high", "bundle"],
            )
        return nodes.withColumn(
            "taken", expr(_multivariate_hypergeometric(f"{seed}, low, high, {tier}"))
        )

    def child_quotas_sql(first_slot: str, count: str) -> str:
        quota = f"(q.rank AS rank, {first_slot} AS first_slot, {count} AS blocks)"
        return f"filter(zip_with(quotas, taken, (q, n) -> {quota}), q -> q.blocks > 0)"

    split_sql = f"""stack(2, low, {midpoint}, {child_quotas_sql("q.first_slot", "n")},
        {midpoint}, high, {child_quotas_sql("q.first_slot + n", "q.blocks - n")}) AS (low, high, quotas)"""
    root = sources.filter("source_blocks > 0").selectExpr(
        "0L AS low",
        f"{num_shards}L AS high",
        "source_rank AS rank",
        "source_blocks AS blocks",
    )
    nodes = group_into_bundles(
        root.withColumn("first_slot", expr("0L")), "first_slot", "blocks"
    )
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            sample_left_half(nodes, 1)
            .selectExpr("bundle", split_sql)
            .filter("size(quotas) > 0")
        )
        if max_rank >= SOURCES_PER_BUNDLE:
            nodes = checkpointed(nodes)
        elif level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(parallelism, "low")
    return nodes.selectExpr(
        "low AS shard", "inline(quotas) AS (source_rank, first_slot, blocks)"
    )


def _multivariate_hypergeometric(seed: str) -> str:
    """Build SQL that samples `draws` of a row's `blocks` and counts them per entry of `quotas`."""
    sample_sql = sample_hypergeometric(
        "urn.total", "q.blocks", "urn.draws", f"{seed}, q.rank"
    )
    initial_sql = (
        "(blocks AS total, draws AS draws, CAST(array() AS array<bigint>) AS taken)"
    )
    merge_sql = """named_struct('total', urn.total - q.blocks,
        'draws', urn.draws - n, 'taken', concat(urn.taken, array(n)))"""
    return f"aggregate(quotas, {initial_sql}, (urn, q) -> {let('n', sample_sql, merge_sql)}).taken"


def _compute_source_targets(
    sizes: DataFrame, weight: Column, scale: float, max_epochs: float, block_words: int
) -> DataFrame:
    """Compute each source's `target`, plus the word `quota` and `source_blocks` that meet it."""
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources, metrics = checkpoint_with_metrics(
        add_row_numbers(per_source, [], nulls_last("source"), "source_rank")
        .withColumn("source_rank", col("source_rank") - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * float(max_epochs)),
        words="sum(source_size)",
    )
    words_per_weight = _solve_words_per_weight(
        sources, scale * (metrics["words"] or 0), max_epochs
    )
    return (
        sources.withColumn("target", least("cap", col("weight") * words_per_weight))
        .withColumn("quota", expr("least(floor(target + 0.5D), floor(cap))"))
        .withColumn(
            "source_blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}")
        )
        .drop("cap")
    )


def _solve_words_per_weight(
    sources: DataFrame, target_words: float, max_epochs: float
) -> float:
    """Solve for the words per unit of weight at which the capped sources sum to `target_words`.

    Each iteration redistributes the shortfall of sources that hit their cap. This is Newton's
    method, and it converges in a few iterations regardless of the number of sources. Sums use
    exact arithmetic so that reruns are reproducible.
    """
    estimate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * estimate
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 20)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (target_words - max_epochs * capped_words)
                / float(uncapped_weight)
            )
            <= estimate
        ):
            return estimate
        estimate = next_estimate


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "name")
    return sizes.join(renamed_sources, expr("source <=> name")).drop("name")


def _with_word_offsets(sizes: DataFrame) -> DataFrame:
    """Add each document's word offset in its source's random order, using a chunked prefix sum."""
    chunk_id = expr(f"pmod(luck, source_rows DIV {_DOCUMENTS_PER_CHUNK} + 1)")
    sizes = sizes.withColumn("stretch", chunk_id)
    chunk_keys = ["source_rank", "stretch"]
    source_window = Window.partitionBy("source_rank").orderBy("stretch")
    chunk_offsets = (
        sizes.groupBy(*chunk_keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *chunk_keys,
            (F.sum("words").over(source_window) - col("words")).alias("earlier"),
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("luck", "key", "number")
    start = col("earlier") + F.sum("size").over(chunk_window) - col("size")
    return sizes.join(chunk_offsets, chunk_keys).withColumn("start", start)
