"""Holdouts and folds of exact sizes.

A split is a handful of key thresholds. Once they are found, assigning a row is a comparison: no
row is shuffled, and the result does not depend on the order or partitioning of the input.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.operators.ordering import find_keys_at_ranks, with_row_index
from ratewood.schema import DEFAULT_SEED, MOTOR_SPEC
from ratewood.workspace import staging

N_FOLDS = 5
TEST_FRACTION = 0.2


def compute_fold_sizes(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Sizes that differ by at most one row, the larger ones first."""
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    size, larger = divmod(n_rows, n_folds)
    return [size + (fold < larger) for fold in range(n_folds)]


def fraction_to_row_count(n_rows: int, share: float) -> int:
    """``ceil(share * n_rows)`` in exact arithmetic, where 0.07 of 100 is 7 and not 8."""
    return math.ceil(Fraction(str(share)) * n_rows)


def _range_index(key: Column, first_keys: Sequence[int | None]) -> Column:
    return sum(
        ((key >= first).cast("int") for first in first_keys if first is not None),
        F.lit(0),
    )


def _split_into_key_ranges(
    rows: DataFrame, key: Column, sizes_for: Callable[[int], Sequence[int]]
) -> Column:
    """Number of the run that a row falls in when key order is cut into runs of given sizes."""
    _, first_keys = find_keys_at_ranks(
        rows, key, lambda n: list(accumulate(sizes_for(n)[:-1]))
    )
    return _range_index(key, first_keys)


def with_folds(
    rows: DataFrame, key: str = MOTOR_SPEC.key, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold``: contiguous runs in the order of a unique integer key."""
    return rows.withColumn(
        "fold",
        _split_into_key_ranges(
            rows, F.col(key), lambda n: compute_fold_sizes(n, n_folds)
        ),
    )


def with_positions_and_folds(
    rows: DataFrame, key: str = MOTOR_SPEC.key, n_folds: int = N_FOLDS
) -> DataFrame:
    """The folds of `with_folds` together with each row's ``train_position``, at a sort's cost."""
    numbered = with_row_index(rows, [key], "train_position")
    first_positions = list(
        accumulate(compute_fold_sizes(numbered.count(), n_folds)[:-1])
    )
    return numbered.withColumn(
        "fold", _range_index(F.col("train_position"), first_positions)
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """A seeded random choice of exactly ``ceil(test_share * n)`` test rows."""

    test_share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("the test share must lie between 0 and 1")

    def mark(self, rows: DataFrame, key: str = MOTOR_SPEC.key) -> DataFrame:
        """Add ``is_test``."""
        return self.mark_with_parts(rows, lambda n_train: [n_train], key, "_part").drop(
            "_part"
        )

    def mark_groups(
        self, rows: DataFrame, group: str, key: str = MOTOR_SPEC.key
    ) -> DataFrame:
        """Add ``is_test`` for that share of the groups, so that none has rows on both sides.

        Each row whose ``group`` is null is a group of its own. Only one hash per group is shuffled.
        """
        seed = f"{self.seed:d}L"
        draw = F.expr(
            f"nvl2({group}, xxhash64({seed}, {group}), xxhash64({seed}, true, {key}))"
        )
        with staging(rows.sparkSession) as keep:
            draws = keep(rows.select(draw.alias("draw")).distinct())
            _, first_training = find_keys_at_ranks(
                draws,
                F.col("draw"),
                lambda n_groups: [fraction_to_row_count(n_groups, self.test_share)],
            )
        return rows.withColumn("is_test", _range_index(draw, first_training) == 0)

    def mark_with_folds(
        self, rows: DataFrame, key: str = MOTOR_SPEC.key, n_folds: int = N_FOLDS
    ) -> DataFrame:
        """Add ``is_test`` and, for the shuffled training rows, ``fold``."""
        return self.mark_with_parts(
            rows, lambda n_train: compute_fold_sizes(n_train, n_folds), key, "fold"
        )

    def mark_with_parts(
        self,
        rows: DataFrame,
        sizes_for: Callable[[int], Sequence[int]],
        key: str,
        name: str,
    ) -> DataFrame:
        """Add ``is_test``, and cut the shuffled training rows into parts; test rows get -1."""

        def all_sizes(n_rows: int) -> list[int]:
            n_test = fraction_to_row_count(n_rows, self.test_share)
            return [n_test, *sizes_for(n_rows - n_test)]

        # For a given seed xxhash64 permutes the 64-bit integers, so distinct keys never tie.
        shuffled = F.expr(
            f"if({key} IS NULL, NULL, xxhash64({self.seed:d}L, bigint({key})))"
        )
        parted = rows.withColumn(
            name, _split_into_key_ranges(rows, shuffled, all_sizes) - 1
        )
        return parted.withColumn("is_test", F.col(name) < 0)
