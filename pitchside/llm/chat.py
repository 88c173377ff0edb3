"""Convert reply trees into formatted training conversations with loss masks."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    first,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from pitchside.core.scratch import checkpoint_with_metrics, new_scratch_path
from pitchside.core.skew import join_summary
from pitchside.llm.steps import MAX_BROADCAST_ROWS, Stage, broadcast_if_small, scratch

_LINKS_PER_TASK = 1_000_000
_MESSAGE_KEY = ["conv_id", "message_id"]
_CONTENT_KEY = ["conv_id", "wording"]
# Wrap conv_id in a struct to make joins on it null-safe.
_CONVERSATION_KEY_SQL = "struct(conv_id) AS conv_id"
_CONTENT_HASH_SQL = "xxhash64(coalesce(role, ''), coalesce(text, '')) AS wording"


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: `begin`, then `role_mark`, role, `text_mark`, text and `end` per turn.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or `reserved` string. This prevents a text from injecting extra turns.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|",
        "<unk>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string has at least two characters and no backslash."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.role_mark, self.text_mark, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        pattern = "|".join(map(re.escape, ("\\", *self._controls)))
        return regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.text_mark, 1)
            remainder = substring_index(raw_turn, self.text_mark, -1)
            text = left(remainder, length(remainder) - len(self.end))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = split(formatted, re.escape(self.role_mark))
        return transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def trained_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""

        def extract_spans(data: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = substring(
                    data, span["byte_start"] + 1, span["byte_length"]
                )
                return self.unescape(span_bytes.cast("string"))

            return transform(loss_mask, extract_span)

        return transform(array(formatted.cast("binary")), extract_spans)[0]


@dataclass(frozen=True)
class ReplyTrees:
    """Reply links and message texts, stored separately so that traversal does not shuffle text.

    `links` joins to `texts` on `wording`, a hash of role and text that only needs to be unique
    within a conversation.
    """

    links: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, messages: DataFrame) -> ReplyTrees:
        """Build reply trees, keeping the highest-scoring message's link for each message id."""
        best_link_sql = f"max(struct(coalesce(double(score), 0) AS score, parent_id, {_CONTENT_HASH_SQL}))"
        links = (
            messages.filter("message_id IS NOT NULL")
            .groupBy(expr(_CONVERSATION_KEY_SQL), "message_id")
            .agg(expr(best_link_sql).alias("best"))
            .select(*_MESSAGE_KEY, "best.*")
        )
        return cls(links, _select_message_texts(messages))


def turns_to_reply_trees(turns: DataFrame) -> ReplyTrees:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one reply chain per conversation.

    Null turns sort last. Rows with the same turn are all kept, ordered by role and text.
    """
    # Split long conversations into chunks of turns that can be numbered in separate tasks.
    chunk_key_sql = (
        "struct(conv_id, turn IS NULL AS late, floor(turn / 1024) AS number) AS stretch"
    )
    turn_key_sql = "struct(conv_id, turn) AS slot"
    turns = turns.selectExpr(
        "conv_id", "turn", "role", "text", chunk_key_sql, turn_key_sql
    )
    n_partitions = _estimate_partition_count(turns.sparkSession, turns.count())

    def materialize_lookup(df: DataFrame) -> DataFrame:
        df, metrics = checkpoint_with_metrics(
            df.coalesce(n_partitions), rows_found="count(*)"
        )
        return broadcast_if_small(df, metrics["rows_found"])

    conv_window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    sizes = turns.groupBy("stretch").count().coalesce(n_partitions)
    offsets = sizes.select(
        "stretch", (F.sum("count").over(conv_window) - col("count")).alias("start")
    )
    # Only rows tied on turn carry their text into the sort, as a tie-breaker.
    sort_input = (
        turns.join(
            materialize_lookup(turns.groupBy("slot").count().filter("count > 1")),
            "slot",
            "left",
        )
        .selectExpr(
            "conv_id",
            "stretch",
            "turn",
            _CONTENT_HASH_SQL,
            *(
                f"if(count > 1, {name}, NULL) AS tied_{name}"
                for name in ("role", "text")
            ),
        )
        .join(materialize_lookup(offsets.filter("start > 0")), "stretch", "left")
    )
    sort_order = map(asc_nulls_last, ("turn", "tied_role", "tied_text"))
    row_number = F.row_number().over(Window.partitionBy("stretch").orderBy(*sort_order))
    numbered = sort_input.withColumn(
        "message_id", coalesce("start", lit(0)) + row_number
    )
    parent_sql = "nullif(message_id - 1, 0) AS parent_id"
    links = numbered.selectExpr(
        _CONVERSATION_KEY_SQL, "message_id", "0D AS score", parent_sql, "wording"
    )
    return ReplyTrees(links, _select_message_texts(turns))


def format_reply_trees(
    messages: DataFrame | ReplyTrees,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    large_tree: int = 10_000,
) -> DataFrame:
    """Format the top `branches` of each conversation (all if None) as one text per branch.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is a
    root-to-leaf path. Branches are ranked by mean message score, then by leaf id. The result has
    `conv_id`, `branch` (the rank), `leaf_id`, `score`, `n_turns`, `formatted` and `loss_mask`. The
    mask has one span for each text of `trained_role`, with zero-based offsets in both code points
    and UTF-8 bytes.

    Null roles and texts are treated as empty, null scores as 0, and a null `conv_id` as a regular
    id. A message with a null or unknown parent is a root. Messages are deduplicated by id, keeping
    the highest score. Messages without an id, or whose ancestors form a cycle, are dropped. Empty
    input returns an empty result.

    Paths are resolved by pointer jumping, so a depth of `d` takes `log2(d)` self-joins. Texts are
    excluded from these joins and shuffled once, to co-locate them with their conversation's paths.
    To handle skew, a conversation with more than `large_tree` rows is instead partitioned by text
    and then by branch. This threshold never affects the result.
    """
    trees = messages if isinstance(messages, ReplyTrees) else ReplyTrees.of(messages)
    spark = trees.links.sparkSession
    paths_dir = new_scratch_path(spark, "paths")
    n_rows = trees.texts.count()
    n_files = _estimate_partition_count(spark, n_rows)
    with scratch(spark) as stage:
        # Each step reads a union of earlier ones, so without coalescing the file count would double.
        def coalesce_and_stage(df: DataFrame) -> DataFrame:
            return stage(df.coalesce(n_files))

        selected_paths = _select_branch_paths(
            coalesce_and_stage(trees.links), branches, coalesce_and_stage
        )
        selected_paths.coalesce(n_files).write.parquet(paths_dir)
        # Scale the threshold with the input so that the large conversation ids fit in a broadcast.
        is_large = col("count") > max(large_tree, n_rows // MAX_BROADCAST_ROWS)
        large_ids = (
            trees.texts.groupBy("conv_id").count().filter(is_large).select("conv_id")
        )
        large_ids, metrics = checkpoint_with_metrics(
            large_ids.coalesce(n_files), count="count(*)"
        )
    paths = spark.read.schema(selected_paths.schema).parquet(paths_dir)
    if not metrics["count"]:
        return _apply_chat_template(
            _attach_texts_by_conversation(paths, trees.texts), template, trained_role
        )

    def join_large_ids(how: str) -> list[DataFrame]:
        return [
            df.join(broadcast(large_ids), "conv_id", how) for df in (paths, trees.texts)
        ]

    small_convs = _apply_chat_template(
        _attach_texts_by_conversation(*join_large_ids("anti")), template, trained_role
    )
    return small_convs.union(
        _apply_chat_template(
            _attach_texts_by_branch(*join_large_ids("semi")), template, trained_role
        )
    )


def _estimate_partition_count(spark: SparkSession, n_links: int) -> int:
    """Size partitions for links, which are far smaller than texts and need fewer than the default."""
    return max(spark.sparkContext.defaultParallelism, n_links // _LINKS_PER_TASK)


def _select_message_texts(df: DataFrame) -> DataFrame:
    filled_columns = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
    return df.selectExpr(_CONVERSATION_KEY_SQL, _CONTENT_HASH_SQL, *filled_columns)


def _select_branch_paths(
    links: DataFrame, branches: int | None, stage: Stage
) -> DataFrame:
    """Return one row per message in each selected branch, with its `depth` and `wording`."""
    ancestor_tables, resolved = _build_ancestor_tables(links, stage)
    parents = links.selectExpr("conv_id", "parent_id AS message_id").distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(desc("score"), "message_id")
    leaves = (
        resolved.join(parents, _MESSAGE_KEY, "anti")
        .withColumn("score", col("total") / col("depth"))
        .withColumn("branch", F.row_number().over(rank_window))
    )
    if branches is not None:
        leaves = leaves.filter(col("branch") <= branches)
    paths = stage(
        leaves.drop("above", "total").withColumn("leaf_id", col("message_id"))
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ancestors = paths.filter(col("depth") > 1 << level).join(
            ancestor_table, _MESSAGE_KEY
        )
        updates = {"message_id": col("above"), "depth": col("depth") - (1 << level)}
        paths = paths.unionByName(stage(ancestors.withColumns(updates).drop("above")))
    return paths.join(links.select(*_MESSAGE_KEY, "wording"), _MESSAGE_KEY).drop(
        "message_id"
    )


def _build_ancestor_tables(
    links: DataFrame, stage: Stage
) -> tuple[list[DataFrame], DataFrame]:
    """Return the (2 ** k)-th ancestors per level `k`, and each path's `depth` and `total` score."""
    current = links.selectExpr(
        *_MESSAGE_KEY, "parent_id AS above", "1L AS depth", "score AS total"
    )
    ancestor_tables = []
    resolved = current.filter("above IS NULL")
    previous_count = None
    while True:
        unresolved = current.filter("above IS NOT NULL")
        count = unresolved.count()
        # If an iteration resolves no message to its root, the rest are in or descend from a cycle.
        if count in (0, previous_count):
            return ancestor_tables, resolved
        ancestor_tables.append(unresolved.select(*_MESSAGE_KEY, "above"))
        join_keys = ["conv_id", "above"]
        ancestors = resolved.union(unresolved).toDF(
            *join_keys, "further", "its_depth", "its_total"
        )
        # Pre-filter so that a few deep conversations do not force a full shuffle at every level.
        if count <= MAX_BROADCAST_ROWS:
            ancestors = ancestors.join(
                broadcast(unresolved.select(join_keys)), join_keys, "semi"
            )
        next_level = unresolved.join(ancestors, join_keys, "left").selectExpr(
            *_MESSAGE_KEY,
            "further AS above",
            "depth + coalesce(its_depth, 0) AS depth",
            "total + coalesce(its_total, 0) AS total",
        )
        current, previous_count = stage(next_level), count
        resolved = resolved.union(current.filter("above IS NULL"))


def _attach_texts_by_conversation(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Add role and text to `paths`, partitioned by conversation. Texts sort before their path rows."""
    combined = paths.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    content_window = (
        Window.partitionBy(_CONTENT_KEY)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_columns = {
        name: first(name).over(content_window) for name in ("role", "text")
    }
    return combined.withColumns(filled_columns).filter("depth IS NOT NULL")


def _attach_texts_by_branch(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Add role and text to `paths`, partitioned by branch."""
    turns = join_summary(paths, texts.dropDuplicates(_CONTENT_KEY), _CONTENT_KEY)
    return turns.repartition("conv_id", "branch")


def _apply_chat_template(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    role, text = (template.escape(col(name)) for name in ("role", "text"))
    begin_marker = when(col("depth") == 1, template.begin).otherwise("")
    markers = [
        lit(marker) for marker in (template.role_mark, template.text_mark, template.end)
    ]
    formatted_turn = concat(
        begin_marker, markers[0], role, markers[1], "text", markers[2]
    )
    branch_window = Window.partitionBy("conv_id", "branch").orderBy("depth")
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        start = (
            F.sum(length_fn("written")).over(branch_window)
            - length_fn(markers[2])
            - length_fn("text")
        )
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("text").alias(f"{prefix}length"),
        ]
    return (
        turns.withColumn("text", text)
        .withColumn("written", formatted_turn)
        .withColumn("span", when(col("role") == trained_role, struct(*span_fields)))
        .groupBy("conv_id", "branch", "leaf_id", "score")
        .agg(
            sort_array(collect_list(struct("depth", "written", "span"))).alias("turns")
        )
        .selectExpr(
            "conv_id.conv_id",
            "branch",
            "leaf_id",
            "score",
            "bigint(size(turns)) AS n_turns",
            "array_join(turns.written, '') AS formatted",
            "array_compact(turns.span) AS loss_mask",
        )
    )
