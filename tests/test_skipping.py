import random

import pytest

from pitchside.sources.skipping import build_pushdown_filter
from pitchside.sources.tables import Batch, Table
from tests.compare import rows
from tests.scans import collect_scans

ROWS_PER_WRITE = 20_000


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


def test_rows_scanned_for_sparse_ids_stay_constant_as_table_grows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    rows_read = []
    # Every write spans the full ID range, so only a Bloom filter can prune it.
    batch_ids = [5_000_000, *range(999, 1000 * ROWS_PER_WRITE, 500_000)]
    batch = Batch.of(ids(spark, batch_ids), "id")
    for offset in range(6):
        table.append(spark.range(offset, 1000 * ROWS_PER_WRITE, 1000, numPartitions=1))
        rows_read += [
            scan.rows
            for scan in collect_scans(batch.touched(table.read()), str(tmp_path))
        ]
    assert rows_read == [ROWS_PER_WRITE] * 6
    expected_df = batch.rows.join(table.read(), "id", "left_anti")
    assert (
        rows(table.insert_absent(batch, ["id"]))
        == rows(expected_df)
        == [(n,) for n in batch_ids[1:]]
    )


def test_large_batch_with_few_old_ids_prunes_intermediate_ranges(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(20 * ROWS_PER_WRITE, numPartitions=20))
    recent_ids = range(20 * ROWS_PER_WRITE - 10, 20 * ROWS_PER_WRITE + 3000)
    matched_df = Batch.of(ids(spark, [5, 6, 100_001, *recent_ids]), "id").touched(
        table.read()
    )
    (scan,) = collect_scans(matched_df, str(tmp_path))
    assert matched_df.count() == 13 and scan.rows <= 3 * ROWS_PER_WRITE


@pytest.mark.parametrize("count", [0, 3, 512, 5000])
def test_pushdown_filter_matches_all_non_null_ids(spark, count):
    rng = random.Random(count)
    values = [rng.getrandbits(rng.randint(1, 63)) * (-1) ** n for n in range(count)]
    keys_df = ids(spark, [*[-(2**63), 2**63 - 1, *values][:count], None])
    assert (
        keys_df.filter(build_pushdown_filter(keys_df, "id", count + 1)).count() == count
    )
