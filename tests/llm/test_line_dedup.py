import random

import pyarrow.parquet as pq
import pytest

from pitchside.llm import line_dedup
from pitchside.llm.expressions import within_edit_distance
from pitchside.llm.line_dedup import remove_repeated_lines
from pitchside.llm.queries import novel_lines
from tests.compare import rows, run_sql
from tests.llm.corpus import documents, generate_words, uses_python_udf, table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_char_edits(text, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_matches_full_computation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 80]))) for _ in range(800)
    ]
    pairs = [
        (n, text, apply_char_edits(text, rng, n % 7), n % 4)
        for n, text in enumerate(texts)
    ]
    df = table(spark, pairs, id="int64", a="string", b="string", allowed="int64")
    assert rows(
        df.selectExpr("id", within_edit_distance("a", "b", "allowed", 3) + " AS near")
    ) == [(n, edit_distance(a, b) <= threshold) for n, a, b, threshold in pairs]


@pytest.mark.parametrize(("max_edits", "slice_size"), [(0, 256), (2, 256), (3, 2)])
def test_line_dedup_matches_brute_force(spark, many_partitions, max_edits, slice_size):
    rng = random.Random(2)
    base_lines = [
        "".join(rng.choices("abcé", k=size)) for size in [3, 4, 7, 8, 12, 13, *[25] * 3]
    ]
    lines = [
        apply_char_edits(rng.choice(base_lines), rng, rng.randint(0, 6))
        for _ in range(240)
    ]

    def is_near_duplicate(left, right):
        threshold = min(max_edits, min(len(left), len(right)) // 4)
        return (
            abs(len(left) - len(right)) <= threshold
            and edit_distance(left, right) <= threshold
        )

    keep_mask = [
        not (line and any(is_near_duplicate(line, prev) for prev in lines[:n]))
        for n, line in enumerate(lines)
    ]
    docs = documents(
        spark, [(n, "\n".join(lines[n : n + 6])) for n in range(0, 240, 6)]
    )
    assert rows(remove_repeated_lines(docs, max_edits, 4, slice_size)) == [
        (
            n,
            "\n".join(lines[k] for k in range(n, n + 6) if keep_mask[k]),
            6,
            6 - sum(keep_mask[n : n + 6]),
        )
        for n in range(0, 240, 6)
    ]


def find_duplicate_lines_with_sql(data_dir):
    """Count the lines in each document that are near duplicates of an earlier line in the corpus.

    Compares all lines of similar length in DuckDB. Its `levenshtein` counts bytes, so the only
    multi-byte character in the test data is replaced first.
    """
    sql = r"""
        WITH lines AS (
            SELECT doc_id, (doc_id, generate_subscripts(parts, 1)) AS place, unnest(parts) AS line
            FROM (SELECT doc_id, split(replace(text, '😀', '#'), chr(10)) AS parts FROM documents)
        )
        SELECT a.doc_id, count(DISTINCT a.place)
        FROM lines a JOIN lines b ON b.place < a.place AND abs(len(a.line) - len(b.line)) <= 2
        WHERE levenshtein(a.line, b.line) <= least(2, len(a.line) // 20, len(b.line) // 20)
        GROUP BY ALL"""
    return sorted(run_sql(sql, data_dir)[1])


def test_templated_lines_match_brute_force(spark, tmp_path):
    rng = random.Random(3)

    def generate_digits(min_length):
        return "".join(rng.choices("012", k=min_length + rng.randint(0, 1)))

    lines = [
        f"Thank you for your order, your reference is {generate_digits(10)}"
        for _ in range(300)
    ]
    lines += [
        f"At {generate_digits(5)} the worker took up the task number {generate_digits(5)}."
        for _ in range(300)
    ]
    lines += [apply_char_edits(rng.choice(lines), rng, 1) for _ in range(20)]
    docs = documents(spark, enumerate(rng.sample(lines, len(lines)))).select(
        "doc_id", "text"
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = find_duplicate_lines_with_sql(tmp_path)
    assert 40 < len(expected) < 300
    for result in (
        novel_lines(spark, str(tmp_path)),
        remove_repeated_lines(docs, slice_size=8),
    ):
        assert rows(result.filter("n_removed > 0"), "doc_id", "n_removed") == expected


def test_templated_lines_are_compared_in_small_buckets(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = line_dedup._near_an_earlier
    max_bucket_sizes = []

    def verify_spy(candidates_df, *args):
        bucket_sizes_df = (
            candidates_df.selectExpr("inline(meetings)").groupBy("segment").count()
        )
        max_bucket_sizes.extend(bucket_sizes_df.selectExpr("max(count)").first())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_near_an_earlier", verify_spy)
    template = "Thank you for your order, your reference is {:012d}"
    lines = [template.format(rng.randrange(10**12)) for _ in range(10_000)]
    remove_repeated_lines(documents(spark, enumerate(lines)))
    assert max_bucket_sizes[0] < 30


def test_numbered_lines_match_brute_force_and_neighbour_checks_prune_most(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(5)
    original_neighbours = line_dedup._neighbours
    candidate_counts = []

    def neighbours_spy(candidates_df, tasks):
        candidate_counts.append(candidates_df.count())
        return original_neighbours(candidates_df, tasks)

    monkeypatch.setattr(line_dedup, "_neighbours", neighbours_spy)
    numbers = rng.sample(range(0, 7_000, 7), 1_000)
    lines = [
        f"The order number {number:08d} has left our warehouse." for number in numbers
    ]
    docs = documents(spark, enumerate(lines)).select("doc_id", "text")
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    result = remove_repeated_lines(docs, slice_size=32)
    assert rows(
        result.filter("n_removed > 0"), "doc_id", "n_removed"
    ) == find_duplicate_lines_with_sql(tmp_path)
    assert candidate_counts[0] == 1_000 and candidate_counts[-1] < 250


def test_handles_edge_cases_and_very_long_lines(spark):
    long_line = " ".join(generate_words(1, 20_000))
    edge_cases = [
        (1, "a\n \n\na"),
        (1, "a\n \n\na"),
        (None, "a\nb"),
        (2, None),
        (3, ""),
        (4, long_line),
    ]
    result = remove_repeated_lines(
        documents(spark, [*edge_cases, (5, f"x{long_line}y\nxyz{long_line}")])
    )
    assert not uses_python_udf(result)
    assert rows(result) == [
        (1, "a\n \n", 4, 1),
        (1, "a\n \n", 4, 1),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, long_line, 1, 0),
        (5, f"xyz{long_line}", 2, 1),
        (None, "b", 2, 1),
    ]


def test_empty_input(spark):
    assert rows(remove_repeated_lines(documents(spark, []))) == []
