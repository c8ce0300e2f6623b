import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewood.operators.splits import (
    HoldoutSplit,
    compute_fold_sizes,
    fraction_to_row_count,
    with_folds,
)
from ratewood.workspace import create_local_df
from tests.support import get_physical_plan


@given(st.integers(0, 10**15), st.integers(2, 50))
def test_fold_sizes_cover_all_rows_and_are_balanced(n_rows, n_folds):
    sizes = compute_fold_sizes(n_rows, n_folds)
    assert sum(sizes) == n_rows
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[0] - sizes[-1] <= 1


def test_fraction_to_row_count_is_exact():
    assert [
        fraction_to_row_count(100, 0.07),
        fraction_to_row_count(7, 0.2),
        fraction_to_row_count(0, 0.2),
    ] == [7, 2, 0]


@pytest.mark.parametrize("expected", ["0001112223344", "012", ""])
def test_folds_are_contiguous_key_ranges(spark, expected):
    folds_df = with_folds(spark.range(0, 10 * len(expected), 10).repartition(3), "id")
    assert "".join(str(row.fold) for row in sorted(folds_df.collect())) == expected


def test_holdout_depends_on_seed_not_partitioning(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in HoldoutSplit(0.3, seed)
            .mark(df, "id")
            .filter("is_test")
            .collect()
        }

    holdout_ids = get_holdout_ids(spark.range(1001, numPartitions=1), seed=1)
    assert len(holdout_ids) == 301
    assert holdout_ids == get_holdout_ids(
        spark.range(1000, -1, -1).repartition(7), seed=1
    )
    assert holdout_ids != get_holdout_ids(spark.range(1001), seed=2)


def test_training_rows_get_exact_fold_sizes_without_shuffle(spark):
    split_df = HoldoutSplit().mark_with_folds(spark.range(17), "id")
    assert dict(split_df.groupBy("fold").count().collect()) == {
        -1: 4,
        0: 3,
        1: 3,
        2: 3,
        3: 2,
        4: 2,
    }
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize(
    ("keys", "problem"), [([1, 2, None], "null"), ([4] * 10, "repeated")]
)
def test_holdout_rejects_null_or_duplicate_keys(spark, keys, problem):
    with pytest.raises(ValueError, match=problem):
        HoldoutSplit().mark(
            create_local_df(spark, [(key,) for key in keys], "row_no long")
        )


def test_group_split_is_disjoint_regardless_of_partitioning(spark):
    def get_assignments(df, seed):
        split_rows = HoldoutSplit(0.2, seed).mark_groups(df, "policy", "id").collect()
        return {(row.policy or row.id, row.is_test) for row in split_rows}

    policy_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS policy"
    )
    df = spark.range(900).selectExpr("id", policy_expr)
    assignments = get_assignments(df, 1)
    assert len(assignments) == len(dict(assignments)) == 1 + 100 + 300
    assert sum(dict(assignments).values()) == 81
    assert (
        get_assignments(df.repartition(7), 1) == assignments != get_assignments(df, 2)
    )
    assert [get_assignments(df.limit(n), 1) for n in (0, 1)] == [set(), {("hot", True)}]
