"""Column expression helpers shared across jobs."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(column: str) -> Column:
    """Return false for null, NaN and infinite values.

    Spark orders NaN above infinity, so a single comparison covers both.
    """
    return F.expr(f"{column} IS NOT NULL AND abs(double({column})) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(f"if(abs(double({column})) < double('inf'), double({column}), NULL)")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to which of them are null."""
    hash_args = ", ".join(f"{column}, isnull({column})" for column in columns)
    return F.expr(f"xxhash64({seed:d}L, {hash_args})")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
