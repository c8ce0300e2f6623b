"""Strict parsing of numbers from text.

Spark's casts accept some invalid input (``Infinity``, ``1f``, tabs) and reject some valid input
(``1e+05`` as an integer). Every parser here returns null for invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

_NUMBER_PATTERN = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_ZERO_FRACTION_PATTERN = r"^ *+[+-]?[0-9]++\.?0*+ *+\z"


def parse_double(text: Column) -> Column:
    """Parse a finite decimal or scientific literal, with optional sign and surrounding spaces."""
    value = text.cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer written without a decimal point or exponent."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_bigint(text: Column) -> Column:
    """Parse any exactly integral number that fits in 64 bits, e.g. ``7``, ``1.0`` or ``1e+05``."""
    digits = F.regexp_replace(text, "[eE].*|[^0-9]", "")
    n_trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    n_decimals = F.length(F.regexp_extract(text, "[.]([0-9]*)", 1))
    exponent = F.regexp_substr(text, F.lit("(?<=[eE])[+-]?[0-9]+")).cast("double")
    is_integral = F.coalesce(exponent, F.lit(0)) + n_trailing_zeros >= n_decimals
    is_in_range = F.abs(text.cast("double")) < 1e19
    return (
        F.when(
            text.rlike(_ZERO_FRACTION_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(text.isNull() | ~text.rlike(_NUMBER_PATTERN), None)
        .when(n_trailing_zeros == F.length(digits), 0)
        .when(
            is_in_range & is_integral,
            text.try_cast("decimal(38, 0)").try_cast("bigint"),
        )
    )


NUMBER_PARSERS = {LongType(): parse_bigint, DoubleType(): parse_double}
