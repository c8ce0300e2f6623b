"""Data quality checks and profiling for the stored policy table, which enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructField

from ratewood.functions.values import finite_or_null, is_finite, literal_array, row_hash
from ratewood.operators.cells import sum_columns
from ratewood.operators.history import (
    changed_column_names,
    filter_non_null_keys,
    deduplicate_policies,
)
from ratewood.operators.joins import look_up
from ratewood.operators.ordering import get_latest_per_key
from ratewood.operators.prepare import has_exposure
from ratewood.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, POLICY_COLUMNS
from ratewood.workspace import checkpoint, create_local_df

BONUS_MALUS_RANGE = (50, 230)
PROFILE_COLUMNS = (*CATEGORICAL_FEATURES, "vehpower", "vehage", "drivage", "bonusmalus")

# 2^14 HLL registers give a standard error of 0.8%; the quantile rank error is at most n / 5000.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 5000


def _build_validation_rules() -> dict[str, Column]:
    low, high = BONUS_MALUS_RANGE
    return {
        "idpol_null": F.expr("idpol IS NULL"),
        "idpol_repeated": F.expr("n_copies IS NOT NULL"),
        "claimnb_invalid": F.expr("claimnb IS NULL OR claimnb < 0"),
        "exposure_invalid": F.expr("exposure IS NULL") | ~has_exposure(),
        "bonusmalus_range": F.expr(f"bonusmalus NOT BETWEEN {low} AND {high}"),
        "category_null": F.greatest(*map(F.isnull, CATEGORICAL_FEATURES)),
        "numeric_missing": ~F.least(*map(is_finite, NUMERIC_FEATURES)),
    }


def find_invalid_rows(policies: DataFrame) -> DataFrame:
    """Return the rows that violate a key or value rule, with the rule names in ``broken_rules``."""
    key_counts = (
        filter_non_null_keys(policies)
        .groupBy("idpol")
        .agg(F.count("*").alias("n_copies"))
    )
    broken_rules = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in _build_validation_rules().items()
            )
        )
    )
    return (
        look_up(policies, checkpoint(key_counts.filter("n_copies > 1")), ["idpol"])
        .filter(F.greatest(*_build_validation_rules().values()))
        .select(*policies.columns, broken_rules.alias("broken_rules"))
    )


def summarize_violations(invalid_rows: DataFrame, n_checked: int) -> DataFrame:
    """Aggregate the output of `find_invalid_rows` by rule, including rules with no violations."""
    rules = create_local_df(
        invalid_rows.sparkSession,
        [(name,) for name in _build_validation_rules()],
        "rule string",
    )
    return (
        invalid_rows.selectExpr("explode(broken_rules) AS rule", "row_no")
        .unionByName(rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            F.count("row_no").alias("n_failed"),
            F.lit(n_checked).cast("bigint").alias("n_checked"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def find_duplicate_keys(policies: DataFrame) -> DataFrame:
    """Find policy numbers stored more than once; ``n_versions`` is 1 for exact duplicates."""
    versions = filter_non_null_keys(policies).groupBy(*POLICY_COLUMNS)
    versions = versions.agg(
        F.count("*").alias("n_rows"),
        F.min("row_no").alias("first"),
        F.max("row_no").alias("last"),
    )
    key_stats = versions.groupBy("idpol").agg(
        *sum_columns("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
    )
    return key_stats.filter("n_rows > 1")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute missing and exact distinct counts per column, plus statistics for numeric columns.

    Null, NaN and infinite values count as missing.
    """
    fractional_cols = [
        f.name for f in df.schema if isinstance(f.dataType, FractionalType)
    ]
    df = df.withColumns({name: finite_or_null(name) for name in fractional_cols})

    def build_stack_args(field: StructField) -> str:
        """Build a ``stack`` row with the value in the bigint, double or string slot for its type."""
        slots = ["bigint(NULL)", "double(NULL)", "string(NULL)"]
        slot_index = (
            0
            if isinstance(field.dataType, IntegralType)
            else 1 + (field.name not in fractional_cols)
        )
        slots[slot_index] = slots[slot_index].replace("NULL", field.name)
        return f"'{field.name}', {', '.join(slots)}"

    def build_summary_expr(field: StructField) -> str:
        numeric_value = f"double({field.name if isinstance(field.dataType, NumericType) else 'NULL'})"
        return f"""struct(
            '{field.name}' AS column_name, count_if({field.name} IS NULL) AS n_missing,
            min({numeric_value}) AS min_value, max({numeric_value}) AS max_value,
            avg({numeric_value}) AS mean_value, stddev_samp({numeric_value}) AS std_value)"""

    stack_args = ", ".join(map(build_stack_args, df.schema))
    distinct_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, whole, real, text)"
        )
        .distinct()
        .groupBy("column_name")
        .agg(F.expr("count(whole) + count(real) + count(text) AS n_distinct"))
    )
    summaries = df.selectExpr(
        f"array({', '.join(map(build_summary_expr, df.schema))}) AS summaries"
    )
    return (
        summaries.select(F.inline("summaries"))
        .join(distinct_counts, "column_name", "left")
        .selectExpr(
            "column_name",
            "n_missing",
            "coalesce(n_distinct, 0) AS n_distinct",
            "min_value",
            "max_value",
            "mean_value",
            "std_value",
        )
    )


def estimate_percentiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature's finite values with single-pass sketches."""
    probabilities = literal_array([pct / 100 for pct in range(1, 100)], "double")
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(finite_or_null(name)).alias("n_values"),
            F.percentile_approx(
                finite_or_null(name), probabilities, QUANTILE_ACCURACY
            ).alias("values"),
        )
        for name in features
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .selectExpr("*", "posexplode(values) AS (place, quantile_value)")
        .selectExpr("feature", "place + 1 AS pct", "n_values", "quantile_value")
    )


def estimate_distinct_profiles(
    policies: DataFrame, group_col: str = "region"
) -> DataFrame:
    """Estimate the number of distinct policies and risk profiles per group and overall.

    The grand total merges the per-group HLL sketches, so rows are scanned and hashed only once.
    """
    sketches = policies.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("idpol", SKETCH_BITS).alias("policies"),
        F.hll_sketch_agg(row_hash(PROFILE_COLUMNS), SKETCH_BITS).alias("profiles"),
    )
    total_row = create_local_df(policies.sparkSession, [(True,)], "is_total boolean")
    return (
        sketches.withColumn("is_total", F.expr("explode(array(false, true))"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("is_total", F.expr(f"if(is_total, NULL, {group_col}) AS {group_col}"))
        .agg(
            *sum_columns("n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(policies, true)) AS n_policies"),
            F.expr("hll_sketch_estimate(hll_union_agg(profiles, true)) AS n_profiles"),
        )
    )


def detect_delivery_changes(records: DataFrame, policies: DataFrame) -> DataFrame:
    """Compare each policy's latest delivered record with its latest stored row.

    ``status`` is ``new``, ``same`` or ``changed``. A stored NaN counts as null, as in input files.
    """
    delivered = get_latest_per_key(
        filter_non_null_keys(records), "idpol", ["file_name", "line_no"]
    )
    nan_to_null = {
        name: F.expr(f"nanvl({name}, NULL)") for name in ("exposure", "density")
    }
    stored = deduplicate_policies(policies.withColumns(nan_to_null))
    return (
        delivered.join(
            stored.selectExpr("idpol", "struct(*) AS stored"), "idpol", "left"
        )
        .withColumn("differences", changed_column_names(POLICY_COLUMNS[1:], "stored"))
        .selectExpr(
            "idpol",
            "file_name",
            "line_no",
            "if(stored IS NULL, 'new', if(differences = '', 'same', 'changed')) AS status",
            "if(status = 'changed', differences, NULL) AS changed_columns",
        )
    )
