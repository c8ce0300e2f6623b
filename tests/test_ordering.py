import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ratewood.operators import ordering
from ratewood.workspace import session_settings, create_local_df
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing, which merges small inputs into one partition and hides offset bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_index_is_consecutive_across_partitions_with_skewed_key(spark):
    rng = random.Random(0)
    rows = [(rng.choice([5, 5, None, rng.randrange(20)]), i) for i in range(1000)]
    df = create_local_df(spark, rows, "value int, id int").repartition(7)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))

    indexed_df = ordering.with_row_index(df, [F.asc_nulls_last("value"), "id"])

    assert_same_rows(
        indexed_df, [(*row, index) for index, row in enumerate(sorted_rows)]
    )


def test_running_totals_restart_for_each_group(spark):
    groups = {"hot": range(500), "one": range(1), "small": range(9)}
    rows = [(name, i, i % 7) for name, indices in groups.items() for i in indices]
    df = create_local_df(spark, rows, "name string, no int, size long")
    expected = []
    for name, indices in groups.items():
        *prefix_sums, total = accumulate((i % 7 for i in indices), initial=0)
        expected += [(name, i, prefix_sums[i], total) for i in indices]

    totals_df = ordering.with_running_total(df, ["name"], "no", "size")

    assert_same_rows(
        totals_df.select("name", "no", "size_before", "size_total"), expected
    )


@pytest.mark.parametrize(
    "keys",
    [
        range(-40, 9000, 3),
        [-(2**63), 2**63 - 1, *(sign << bit for bit in range(63) for sign in (1, -1))],
        [random.Random(seed).getrandbits(64) - 2**63 for seed in range(9000)],
    ],
    ids=["dense", "exponential", "random"],
)
@pytest.mark.parametrize("histogram_bits", [ordering.HISTOGRAM_BITS, 4])
def test_keys_at_ranks_are_exact(spark, monkeypatch, keys, histogram_bits):
    monkeypatch.setattr(ordering, "HISTOGRAM_BITS", histogram_bits)
    df = create_local_df(spark, [(key,) for key in keys], "key long")

    def get_ranks(n):
        return [0, 1, n // 3, n // 2, n // 2, n - 1, n]

    n_rows, actual_keys = ordering.find_keys_at_ranks(df, F.col("key"), get_ranks)

    assert n_rows == len(keys)
    assert actual_keys == [[*sorted(keys), None][rank] for rank in get_ranks(n_rows)]


def test_top_n_per_group(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id < 2, NULL, 'hot') AS name", "id % 10 AS size"
    )
    top_df = ordering.get_top_n_per_group(df, "name", [F.desc("size")], "id", 3, "rank")
    expected = [
        (None, 1, 1),
        (None, 2, 0),
        ("hot", 1, 9),
        ("hot", 2, 19),
        ("hot", 3, 29),
    ]
    assert_same_rows(top_df.select("name", "rank", "id"), expected)
