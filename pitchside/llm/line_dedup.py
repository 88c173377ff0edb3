"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    length,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    split,
    struct,
)

from pitchside.core.scratch import checkpointed
from pitchside.core.skew import join_summary
from pitchside.llm.expressions import common_prefix_length, within_edit_distance
from pitchside.llm.steps import Stage, row_key, scratch

_IS_BLANK = r"btrim(line, ' \t\r\u000B\u000C') = ''"
# Each line has two parity signatures, one for its code points and one for its bigrams. Each maps
# them to 64 classes and sets the bit of every class that occurs an odd number of times.
_SIGNATURES_SQL = """
    aggregate(split(line, ''), (0L AS singles, 0L AS pairs, 0 AS last), (s, c) -> (
        s.singles ^ shiftleft(1L, ascii(c)) AS singles,
        s.pairs ^ shiftleft(1L, hash(s.last * 2097152L + ascii(c))) AS pairs,
        ascii(c) AS last))"""
# Columns of a line in a hot bucket. `is_own` distinguishes an indexed segment from a probe-only one.
_ENTRY_COLUMNS = ("edits", "shorter", "is_own", "rest")
_MIN_SEGMENT_LENGTH = 2
_MAX_GROWTH_FACTOR = 1.1
_COMPARISON_COLUMNS = ("first", "size", "signatures", "line")
_INITIAL_SLICES = 4
# Repeat the sorted-neighbour pass while it resolves over this fraction of the lines in large buckets.
_MIN_RESOLVED_FRACTION = 0.25


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 20, slice_size: int = 256
) -> DataFrame:
    """Return each row's `doc_id`, `text` with duplicate lines removed, `n_lines` and `n_removed`.

    Lines are split on line feeds and ordered by id (nulls last), then by position. A line is
    removed if any earlier input line is within the edit limit: one edit per `chars_per_edit` code
    points of the shorter line, capped at `max_edits`. Short lines must therefore match exactly.
    Blank lines are always kept. A null text stays null and has no lines. Rows with the same id and
    text count as one document and all get its result. Empty input returns an empty result.

    Exact duplicates are merged first. Near duplicates are found with Pass-Join (Li, Deng, Wang and
    Feng, 2011): a line that allows `t` edits is split into `t + 1` segments, one of which a near
    duplicate must contain unchanged, at one of a few offsets. Lines are bucketed by segment and
    verified in a semi join, which stops at the first match and does not materialize pairs.

    In hot buckets with more than `slice_size` lines, such as templated lines, the shared text is
    stripped and the remainder is segmented again. Buckets that stay hot are compared in slices
    across many tasks, and a line skips further slices once it has a match. In large buckets, lines
    are first compared with their neighbours in sort order, which resolves lines that differ by an
    incrementing counter. A very long text needs a few times its size in memory.
    """
    if not 0 <= max_edits <= 30 or chars_per_edit < 2:
        raise ValueError(
            "Allow 0 to 30 edits, and at most one for every two code points."
        )
    docs = docs.select("doc_id", "text")
    keyed = docs.select(row_key(docs), "text")
    with scratch(docs.sparkSession) as stage:
        lines = stage(
            keyed.select("key", posexplode(split("text", "\n")).alias("place", "line"))
            .filter(f"NOT {_IS_BLANK}")
            .groupBy("line")
            .agg(F.min(struct("key", "place")).alias("first"))
            .withColumns(
                {"size": length("line"), "line_id": monotonically_increasing_id()}
            )
        )
        if max_edits:
            candidates = _find_candidate_lines(
                lines, max_edits, chars_per_edit, slice_size, stage
            )
            near_duplicates = _near_an_earlier(
                candidates, max_edits, chars_per_edit, stage
            )
            lines = lines.join(near_duplicates, "line_id", "anti")
        kept_positions = (
            lines.select("first.*")
            .groupBy("key")
            .agg(collect_list("place").alias("novel"))
        )
        kept_positions = checkpointed(kept_positions)

    blank_positions_sql = f"array_compact(transform(lines, (line, place) -> if({_IS_BLANK}, place, NULL)))"
    return (
        keyed.join(kept_positions, "key", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "kept",
            expr(
                f"sort_array(concat(coalesce(novel, array()), {blank_positions_sql}))"
            ),
        )
        .selectExpr(
            "key.doc_id",
            r"array_join(transform(kept, place -> lines[place]), '\n') AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
        )
    )


def _explode_segments(lines: DataFrame, max_edits: int, probing: bool) -> DataFrame:
    """Return one row per segment or, if `probing`, per substring that could match another line's.

    The other line has `shorter` fewer code points. Some unchanged segment has no more edits than
    segments before it, and likewise after it, which bounds how far it can have shifted.
    """
    segment_specs = [
        f"({edits} AS edits, {length_diff}L AS shorter, {segment_index} AS number, {shift} AS shift)"
        for edits in range(1, max_edits + 1)
        for length_diff, segment_index in product(range(edits + 1), repeat=2)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= edits - segment_index
        and (probing or length_diff == shift == 0)
    ]
    # UTF-8 substrings need a linear scan, so use UTF-32. The generator encodes each line only once.
    fixed_width = lines.selectExpr(
        "*", "explode(array(encode(line, 'UTF-32'))) AS codes"
    )
    return fixed_width.selectExpr("*", f"inline(array({', '.join(segment_specs)}))")


def _with_segment_hash(cut: DataFrame, within: str) -> DataFrame:
    """Add `segment` (a hash of `within`, segment number and text) and `rest` (the line without it)."""
    start, stop = (
        f"((size - shorter) * {n} DIV (edits + 1))" for n in ("number", "(number + 1)")
    )
    text = f"substr(codes, int(4 * ({start} + shift) + 1), int(4 * ({stop} - {start})))"
    remainder = f"concat(left(line, int({start} + shift)), substr(line, int({stop} + shift + 1)))"
    return cut.selectExpr(
        "*", f"xxhash64({within}, number, {text}) AS segment", f"{remainder} AS rest"
    )


def _build_segments(
    lines: DataFrame, max_edits: int, chars_per_edit: int, probing: bool
) -> DataFrame:
    """Return each line's index segments or, if `probing`, its probes for lines no longer than it."""
    segments = _explode_segments(lines, max_edits, probing)
    valid_segments = segments.filter(
        f"least({max_edits}, (size - shorter) DIV {chars_per_edit}) = edits"
    )
    return _with_segment_hash(valid_segments, within="size - shorter")


def _find_candidate_lines(
    lines: DataFrame, max_edits: int, chars_per_edit: int, slice_size: int, stage: Stage
) -> DataFrame:
    """Return lines that share a bucket, with each bucket's segment and slice count in `meetings`."""
    index = (
        _build_segments(lines, max_edits, chars_per_edit, probing=False)
        .groupBy("segment")
        .agg(F.min("line_id").alias("owner"))
    )
    probes = _build_segments(lines, max_edits, chars_per_edit, probing=True)
    # Every line also probes for its own segments, so all owners except the first appear as probes.
    members = stage(
        join_summary(probes, index, ["segment"])
        .filter("line_id <> owner")
        .selectExpr("segment", "explode(array(line_id, owner)) AS line_id")
        .distinct()
    )
    bucketed_lines = lines.join(_meetings(members, slice_size).hint("merge"), "line_id")
    candidates = stage(bucketed_lines.withColumn("signatures", expr(_SIGNATURES_SQL)))

    hot_bucket_lines = candidates.filter("array_max(meetings.slices) > 1")
    entries = (
        _build_segments(hot_bucket_lines, max_edits, chars_per_edit, probing=True)
        .filter("exists(meetings, it -> it.segment = segment AND it.slices > 1)")
        .withColumn("is_own", expr("shorter = 0 AND shift = 0"))
    )
    split_members = _split_hot_buckets(entries, max_edits, slice_size, stage)
    if split_members is None:
        return candidates
    small_bucket_members = candidates.selectExpr("inline(meetings)", "line_id").filter(
        "slices = 1"
    )
    members = stage(small_bucket_members.drop("slices").union(split_members).distinct())
    return stage(
        candidates.drop("meetings").join(_meetings(members, slice_size), "line_id")
    )


def _split_hot_buckets(
    entries: DataFrame, max_edits: int, hot_threshold: int, stage: Stage
) -> DataFrame | None:
    """Split hot buckets and return the new `segment` and `line_id` rows, or None if no split helps.

    Near duplicates that share a segment are just as close without it, so their remainders (`rest`)
    also share a segment. A bucket is split on those segments only if that does not materially
    increase its pair count. It would for variants of one line, which mostly share every segment.
    """
    columns, completed = ["segment", "line_id"], []
    count_aggs = count("*").alias("members"), count_if("is_own").alias("owners")
    while not (entries := stage(entries.select(*columns, *_ENTRY_COLUMNS))).isEmpty():
        child_entries = stage(_resegment_remainders(entries, max_edits))
        sizes = child_entries.groupBy("parent", "pairs", "segment").agg(*count_aggs)
        sizes = stage(sizes.filter("owners > 0"))
        splittable = stage(
            sizes.groupBy("parent", "pairs")
            .agg(expr("sum(double(members) * owners) AS after"))
            .filter(f"after <= {_MAX_GROWTH_FACTOR} * pairs")
            .select("parent")
        )
        if splittable.isEmpty():
            break
        unsplit = entries.join(splittable.toDF("segment"), "segment", "anti")
        child_buckets = sizes.join(splittable, "parent", "semi").filter("members > 1")
        child_entries = child_entries.join(
            child_buckets.select("segment", "members"), "segment"
        )
        completed += [unsplit, child_entries.filter(col("members") <= hot_threshold)]
        entries = child_entries.filter(col("members") > hot_threshold)
    if not completed:
        return None
    return reduce(DataFrame.union, (df.select(columns) for df in [*completed, entries]))


def _resegment_remainders(entries: DataFrame, max_edits: int) -> DataFrame:
    """Segment each `rest` after stripping the prefix and suffix common to its whole bucket.

    Each row records that bucket as `parent` and its pair count as `pairs`. The common prefix of a
    set of strings equals the common prefix of its minimum and maximum.
    """
    affixes = {"head": "rest", "tail": "reverse(rest)"}
    bucket_stats = (
        entries.groupBy("segment")
        .agg(
            *(
                expr(f"array(min({text}), max({text})) AS {affix}")
                for affix, text in affixes.items()
            ),
            expr("min(length(rest)) AS shortest"),
            expr("double(count(*)) * count_if(is_own) AS pairs"),
        )
        .withColumns(
            {
                affix: expr(common_prefix_length(f"{affix}[0]", f"{affix}[1]"))
                for affix in affixes
            }
        )
        .withColumn("tail", expr("least(tail, shortest - head)"))
    )
    trimmed = (
        join_summary(entries, bucket_stats, ["segment"])
        .withColumn("size", expr("length(rest) - head - tail"))
        .filter(f"size - shorter >= {_MIN_SEGMENT_LENGTH} * (edits + 1)")
        .selectExpr(
            *("segment AS parent", "pairs", "line_id", "is_own", "size"),
            "substr(rest, head + 1, size) AS line",
            "(edits, shorter) AS before",
        )
    )
    segments = (
        _explode_segments(trimmed, max_edits, probing=True)
        .filter("edits = before.edits AND shorter = before.shorter")
        .withColumn("is_own", expr("is_own AND shift = 0"))
    )
    return _with_segment_hash(segments, "parent").select(
        "parent", "pairs", "segment", "line_id", *_ENTRY_COLUMNS
    )


def _meetings(members: DataFrame, slice_size: int) -> DataFrame:
    slice_counts = members.groupBy("segment").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    return (
        join_summary(members, slice_counts, ["segment"])
        .groupBy("line_id")
        .agg(collect_list(struct("segment", "slices")).alias("meetings"))
    )


def _near_an_earlier(
    suspects: DataFrame, max_edits: int, chars_per_edit: int, stage: Stage
) -> DataFrame:
    """Return the `line_id` of each candidate that is a near duplicate of an earlier line."""
    targets = suspects.selectExpr("*", "inline(meetings)").selectExpr(
        "segment AS its_segment",
        "pmod(xxhash64(line_id), slices) AS its_slice",
        *(f"{name} AS its_{name}" for name in _COMPARISON_COLUMNS),
    )
    edit_limit = f"least({max_edits}, least(size, its_size) DIV {chars_per_edit})"
    # A substitution flips at most two unigram or four bigram bits; an insertion or deletion one fewer.
    signature_filter = " AND ".join(
        f"bit_count(signatures.{name} ^ its_signatures.{name}) + abs(size - its_size) "
        f"<= {max_flips} * {edit_limit}"
        for name, max_flips in (("pairs", 4), ("singles", 2))
    )
    is_within_limit = within_edit_distance("line", "its_line", edit_limit, max_edits)
    is_duplicate = (
        f"CASE WHEN {signature_filter} AND its_first < first THEN {is_within_limit} END"
    )
    join_condition = expr(
        f"segment = its_segment AND slice = its_slice AND {is_duplicate}"
    )
    max_slices = suspects.agg(F.max(array_max("meetings.slices"))).first()[0] or 1
    # Slices are small but CPU-heavy, so their partitions must not be coalesced by size.
    n_partitions = int(suspects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets = targets.repartition(n_partitions, "its_segment", "its_slice").hint(
        "merge"
    )
    duplicate_dfs = []
    start = 0
    stop = _INITIAL_SLICES
    should_compare_neighbours = max_slices > _INITIAL_SLICES
    while should_compare_neighbours:
        large_bucket_lines = stage(
            suspects.filter(f"array_max(meetings.slices) > {_INITIAL_SLICES}")
        )
        duplicate_dfs.append(
            stage(
                _neighbours(large_bucket_lines, n_partitions)
                .filter(is_duplicate)
                .select("line_id")
                .distinct()
            )
        )
        suspects = suspects.join(duplicate_dfs[-1], "line_id", "anti")
        should_compare_neighbours = duplicate_dfs[-1].count() > max(
            _MIN_RESOLVED_FRACTION * large_bucket_lines.count(), max_slices
        )
    while start < max_slices:
        probes = (
            suspects.selectExpr("*", "inline(meetings)")
            .filter(f"slices > {start}")
            .withColumn(
                "slice", expr(f"explode(sequence({start}L, least({stop}, slices) - 1))")
            )
            .repartition(n_partitions, "segment", "slice")
        )
        duplicate_dfs.append(
            stage(
                probes.join(targets, join_condition, "semi")
                .select("line_id")
                .distinct()
            )
        )
        suspects = suspects.join(duplicate_dfs[-1], "line_id", "anti")
        start, stop = stop, 8 * stop
    return reduce(lambda acc, df: acc.union(df), duplicate_dfs)


def _neighbours(suspects: DataFrame, tasks: int) -> DataFrame:
    """Pair lines that are adjacent in sort order within their largest bucket, in both directions."""
    largest_bucket = "array_max(transform(meetings, it -> (it.slices AS slices, it.segment AS segment)))"
    # Partition on a prefix of each line to bound the size of the range sample.
    partitioned = suspects.withColumn(
        "segment", expr(f"{largest_bucket}.segment")
    ).repartitionByRange(tasks, "segment", expr("left(line, 256)"), "line_id")
    current = struct("line_id", *_COMPARISON_COLUMNS)
    previous = lag(current).over(Window.partitionBy("run", "segment").orderBy("line"))
    symmetric_pairs_sql = (
        "inline(array((own AS one, before AS other), (before AS one, own AS other)))"
    )
    return (
        partitioned.withColumn("run", spark_partition_id())
        .repartition(tasks, "run", "segment")
        .select(current.alias("own"), previous.alias("before"))
        .filter("before IS NOT NULL")
        .selectExpr(symmetric_pairs_sql)
        .selectExpr(
            "one.*", *(f"other.{name} AS its_{name}" for name in _COMPARISON_COLUMNS)
        )
    )
