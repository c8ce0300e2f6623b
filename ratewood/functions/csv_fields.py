"""Column expressions that parse one line of text in the CSV dialect used by deliveries.

Fields are comma-separated and may be enclosed in double quotes, with ``""`` as an escaped quote.
Any other quote makes the line malformed. Spark's CSV reader would silently repair such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line_col: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.expr(rf"""CASE
            WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
            WHEN {line_col} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                THEN regexp_extract_all(concat({line_col}, ','), '({_FIELD_PATTERN}),')
        END""")


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_text(field: Column) -> Column:
    """Return the `unquoted` field, or null if it is a null token."""
    null_values = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return F.when(~field.isin(null_values), unquoted(field))
