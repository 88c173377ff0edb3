import random

import pytest

from pitchside.core import ordering
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_partitions")

ORDER = [*ordering.nulls_last("minute"), "id"]


@pytest.fixture(scope="module")
def records():
    """Return skewed (key, minute, id) rows that include a hot key and a null key."""
    choice = random.Random(0).choice
    return [
        (choice([1] * 12 + [2, 3, None]), choice([None, -1, 5, 5, 5, 9]), n)
        for n in range(600)
    ]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "key int, minute int, id int")


def sort_records(records):
    return sorted(records, key=lambda record: (record[1] is None, record[1], record[2]))


def groups(records):
    return [sort_records(r for r in records if r[0] == key) for key in (1, 2, 3, None)]


@pytest.mark.parametrize("cut", [None, [*ordering.nulls_last("minute"), "id DIV 50"]])
def test_row_numbers_follow_sort_order_per_key(frame, records, cut):
    numbered_df = ordering.add_row_numbers(
        frame, ["key"], ORDER, "number", total="total", cut=cut
    )
    assert rows(numbered_df, "id", "number", "total") == sorted(
        (record[2], row_number, len(group))
        for group in groups(records)
        for row_number, record in enumerate(group, start=1)
    )


def test_hot_key_is_split_across_blocks(frame, records):
    sizes_df = (
        ordering.assign_blocks(frame, ["key"], ORDER)
        .groupBy(ordering.BLOCK_COLUMN)
        .count()
    )
    assert max(rows(sizes_df, "count"))[0] < len(records) / 3


@pytest.mark.parametrize("partitions", [1, 4, 700])
def test_global_row_numbers_are_independent_of_partition_count(
    frame, records, partitions
):
    start = 1 << 40
    numbered_df = ordering.add_global_row_numbers(
        frame.filter("id < 20"), ORDER, "number", start, partitions
    )
    expected = [record[2] for record in sort_records(records[:20])]
    assert rows(numbered_df, "number", "id") == list(enumerate(expected, start))


def test_first_and_last_per_key_preserve_nulls(frame, records):
    assert rows(ordering.first_per_key(frame, ["key"], ORDER)) == [
        g[0] for g in groups(records)
    ]
    assert rows(ordering.last_per_key(frame, ["key"], ORDER)) == [
        g[-1] for g in groups(records)
    ]
