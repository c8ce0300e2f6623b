"""The classic multiplicative tariff: a Poisson regression with one factor per level.

The loss is ``sum(exposure * rate - claims * ln(rate))`` plus half the sum of the squared level
coefficients. This L2 penalty makes the solution unique without dropping a reference level, and
shrinks the factors of levels with little data towards 1.

The solver uses Newton's method and supports any number of levels. Each iteration builds the sparse
Hessian by summing the cells' expected claims per pair of co-occurring levels, then solves for the
step by conjugate gradients. All coefficients are updated jointly, so nested features do not slow
convergence.
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.models.encoder import Encoder
from ratewood.operators.cells import cell_totals
from ratewood.operators.joins import fits_broadcast
from ratewood.operators.prepare import prepare_training_rows
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint, create_local_df

# Newton's method converges quadratically, so the error is about the square of the last step.
STEP_TOLERANCE = 1e-6

_RESIDUAL_TOLERANCE = 1e-10
_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps

_FACTOR_DDL = "feature string, level string, factor double"

HessianVectorProduct = Callable[[np.ndarray], np.ndarray]


def fit_poisson_factors(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Fit one ``factor`` per ``feature`` and ``level``, plus the base rate as feature ``base``.

    The result is empty if the usable rows have no claims.
    """
    spark = df.sparkSession
    spec = replace(spec, numeric=())
    cells_df = checkpoint(cell_totals(prepare_training_rows(df, spec), spec))
    frequency = cells_df.selectExpr("sum(claims) / sum(exposure)").first()[0]
    if not frequency:
        return create_local_df(spark, [], _FACTOR_DDL)
    encoder = Encoder.fit(cells_df, spec.categorical)
    # The intercept uses the slot after the last level and is active for every cell.
    slots = F.array(*encoder.slot_columns, F.lit(encoder.width)).alias("slots")
    encoded_df = checkpoint(
        encoder.encode(cells_df).select(slots, "claims", "exposure")
    )
    initial_coefficients = np.append(np.zeros(encoder.width), np.log(frequency))
    factors = np.exp(
        _minimise_loss(encoded_df, len(spec.categorical) + 1, initial_coefficients)
    )
    levels_df = encoder.level_table(spark).select(
        "feature", "level", _lookup_by_slot(factors, F.col("slot"))
    )
    return create_local_df(spark, [("base", None, factors[-1])], _FACTOR_DDL).union(
        levels_df
    )


def _lookup_by_slot(vector: np.ndarray, slot: Column) -> Column:
    return literal_array(vector.tolist(), "double")[slot]


def _sum_by_slot(terms_df: DataFrame, width: int) -> np.ndarray:
    """Sum (slot, value) rows into a dense vector indexed by slot."""
    slots, values = (
        terms_df.toDF("slot", "value").groupBy("slot").sum("value").toArrow().columns
    )
    return np.bincount(slots, values, width)


def _minimise_loss(
    cells_df: DataFrame, n_active_slots: int, coefficients: np.ndarray
) -> np.ndarray:
    width = len(coefficients)
    penalty = np.append(np.ones(width - 1), 0)
    claims = _sum_by_slot(
        cells_df.selectExpr("explode(slots)", "double(claims)"), width
    )
    step, best_loss = np.zeros(width), np.inf
    while True:
        candidate = coefficients + step
        log_rate = F.aggregate(
            "slots",
            F.lit(0.0),
            lambda acc, slot: acc + _lookup_by_slot(candidate, slot),
        )
        expected_df = cells_df.withColumn(
            "expected", F.col("exposure") * F.exp(log_rate)
        )
        expected, hessian_product = _compute_hessian(expected_df, n_active_slots, width)
        loss = expected[-1] - claims @ candidate + penalty @ candidate**2 / 2
        if not loss <= best_loss + _ROUNDING_TOLERANCE * (
            claims[-1] + claims @ np.abs(candidate)
        ):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        negative_gradient = claims - expected - penalty * coefficients
        step = _solve_conjugate_gradient(
            lambda x: hessian_product(x) + penalty * x,
            expected + penalty,
            negative_gradient,
        )
        # With very large claim totals, rounding error alone can exceed the usual step tolerance.
        if np.abs(step).max() <= max(STEP_TOLERANCE, _ROUNDING_TOLERANCE * claims[-1]):
            return coefficients + step


def _compute_hessian(
    expected_df: DataFrame, n_active_slots: int, width: int
) -> tuple[np.ndarray, HessianVectorProduct]:
    """Return the diagonal of the unpenalised Hessian and a Hessian-vector product function.

    A small Hessian is collected to the driver. A large one stays distributed, and each product
    scans it once.
    """
    index_pairs = combinations_with_replacement(range(n_active_slots), 2)
    pairs_sql = ", ".join(
        f"struct(slots[{a}] AS a, slots[{b}] AS b)" for a, b in index_pairs
    )
    upper_triangle = expected_df.selectExpr(
        f"inline(array({pairs_sql}))", "expected"
    ).groupBy("a", "b")
    symmetrise_sql = (
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
    )
    hessian_df = checkpoint(
        upper_triangle.agg(F.sum("expected").alias("value")).selectExpr(
            symmetrise_sql, "value"
        )
    )
    if fits_broadcast(hessian_df):
        a, b, values = (column.to_numpy() for column in hessian_df.toArrow().columns)
        diagonal = np.bincount(a[a == b], values[a == b], width)
        return diagonal, lambda vector: np.bincount(a, values * vector[b], width)

    def multiply_by_hessian(vector: np.ndarray) -> np.ndarray:
        return _sum_by_slot(
            hessian_df.select(
                "a", F.col("value") * _lookup_by_slot(vector, F.col("b"))
            ),
            width,
        )

    return (
        _sum_by_slot(hessian_df.filter("a = b").drop("b"), width),
        multiply_by_hessian,
    )


def _solve_conjugate_gradient(
    hessian_product: HessianVectorProduct, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``H @ x = rhs`` by conjugate gradients with a diagonal (Jacobi) preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RESIDUAL_TOLERANCE**2 * initial_norm_sq:
        product = hessian_product(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution
