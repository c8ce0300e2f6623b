"""SQL aggregates for the sufficient statistics behind the evaluation metrics.

Rows with the same prediction can be pre-aggregated, so metrics are computed from the columns of
`label_total_aggregates`. Labels are summed as deviations from an ``origin`` to preserve precision
when they are very close together.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewood.schema import MOTOR_SPEC, RateSpec

# Values that match to this many decimals are treated as equal when ranked, banded or reported.
DECIMALS = 9
PERFECT_FIT_TOLERANCE = 1e-12
MIN_RATE = 1e-9

# A centered sum of squares below this fraction of the uncentered one has lost too much precision.
_CANCELLATION_THRESHOLD = 1e-5

# Columns holding the sums of weights, deviations and squared deviations, keyed by `weighted`.
_MOMENT_COLUMNS = {
    True: ("exposure", "weighted_sum", "weighted_squares"),
    False: ("n_rows", "label_sum", "label_squares"),
}


def label_total_aggregates(
    spec: RateSpec = MOTOR_SPEC, origin: str = "0D"
) -> list[Column]:
    """Return the aggregates over usable rows from which every metric can be computed.

    ``origin`` must be constant within a group. A group with a constant label uses that label as
    its origin.
    """
    label = f"({spec.claims} / {spec.exposure})"
    deviation = f"({label} - {origin})"
    label_varies = f"min({label}) < max({label})"
    agg_exprs = {
        "n_rows": "count(*)",
        "claims": f"sum({spec.claims})",
        "exposure": f"sum({spec.exposure})",
        "claim_logs": f"sum(if({spec.claims} > 0, {spec.claims} * ln({label}), 0))",
        "min_label": f"min({label})",
        "max_label": f"max({label})",
        "origin": f"if({label_varies}, min({origin}), min({label}))",
    }
    for weight, (_, sum_col, sum_sq_col) in zip(
        (spec.exposure, 1), _MOMENT_COLUMNS.values(), strict=True
    ):
        agg_exprs[sum_col] = f"if({label_varies}, sum({weight} * {deviation}), 0)"
        agg_exprs[sum_sq_col] = (
            f"if({label_varies}, sum({weight} * {deviation} * {deviation}), 0)"
        )
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def single_row_total_exprs(label: str, weight: str) -> list[str]:
    """Return SQL expressions for the weighted `label_total_aggregates` of a single row."""
    label_exprs = (
        f"double({label}) AS {name}" for name in ("origin", "min_label", "max_label")
    )
    zero_exprs = "0D AS weighted_sum", "0D AS weighted_squares"
    return ["1L AS n_rows", f"double({weight}) AS exposure", *label_exprs, *zero_exprs]


def _has_cancellation_sql(weight: str, sum_dev: str, sum_sq: str) -> str:
    return f"{sum_sq} - {sum_dev} * try_divide({sum_dev}, {weight}) < {_CANCELLATION_THRESHOLD} * {sum_sq}"


def needs_recentering() -> Column:
    """Check whether a `label_total_aggregates` row needs a closer origin to avoid cancellation."""
    return F.expr(
        " OR ".join(
            _has_cancellation_sql(*moments) for moments in _MOMENT_COLUMNS.values()
        )
    )


def moments_about(point: str, weighted: bool = True) -> tuple[str, str]:
    """Return SQL for the sums of deviations and squared deviations from ``point``.

    The expressions apply to a row of `label_total_aggregates`.
    """
    (weight, sum_dev, sum_sq), shift = _MOMENT_COLUMNS[weighted], f"(origin - {point})"
    shifted_sum = f"({sum_dev} + {shift} * {weight})"
    return shifted_sum, f"({sum_sq} + {shift} * ({sum_dev} + {shifted_sum}))"


def r2_aggregates(weighted: bool) -> list[Column]:
    """Return aggregates for ``r2`` and the ``mean`` label, using moments about ``centre``.

    The ``cancels`` column flags catastrophic cancellation in those moments.
    """

    def agg_scored(agg_func: str, expr: str) -> str:
        return f"{agg_func}({expr}) FILTER (WHERE prediction IS NOT NULL)"

    terms = _MOMENT_COLUMNS[weighted][0], *moments_about("centre", weighted)
    weight, sum_dev, sum_sq = (agg_scored("sum", term) for term in terms)
    sse = agg_scored("sum", moments_about("prediction", weighted)[1])
    is_constant = f"{agg_scored('min', 'min_label')} = {agg_scored('max', 'max_label')}"
    is_exact = (
        f"abs(prediction - min_label) <= {PERFECT_FIT_TOLERANCE} * abs(min_label)"
    )
    r2_sql = f"""CASE
        WHEN coalesce({agg_scored("sum", "n_rows")}, 0) < 2 THEN double('nan')
        WHEN {is_constant} THEN double({agg_scored("every", is_exact)})
        ELSE 1 - try_divide({sse}, {sum_sq} - {sum_dev} * try_divide({sum_dev}, {weight}))
    END"""
    return [
        F.expr(f"{r2_sql} AS r2"),
        F.expr(f"min(centre) + try_divide({sum_dev}, {weight}) AS mean"),
        F.expr(
            f"NOT {is_constant} AND {_has_cancellation_sql(weight, sum_dev, sum_sq)} AS cancels"
        ),
    ]


def poisson_deviance(rate: str) -> Column:
    """Return the total Poisson deviance of a `label_total_aggregates` row at a predicted rate."""
    rate = f"greatest({rate}, {MIN_RATE})"
    return F.expr(
        f"greatest(2 * (claim_logs - claims * ln({rate}) - claims + {rate} * exposure), 0)"
    )
