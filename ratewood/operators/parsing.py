"""Parse string fields into typed columns for the line and message sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratewood.functions.numbers import NUMBER_PARSERS
from ratewood.functions.values import quoted


def with_typed_record(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``texts``, an array with one string per schema field, into the struct ``record``.

    Unparseable values become null. All columns of a type share one parser expression: one per
    column generates a method too large for the JVM to compile, and is three times slower.
    """
    raw_cols_by_type, field_exprs = {}, []
    for i, field in enumerate(schema):
        value_expr = f"texts[{i}]"
        if field.dataType in NUMBER_PARSERS:
            same_type_cols = raw_cols_by_type.setdefault(field.dataType, [])
            same_type_cols.append(F.expr(value_expr))
            value_expr = f"_{field.dataType.typeName()}[{len(same_type_cols) - 1}]"
        elif field.dataType != StringType():
            raise TypeError(f"cannot parse text as {field.dataType.simpleString()}")
        field_exprs.append(f"{value_expr} AS {quoted(field.name)}")
    numeric_arrays = {
        f"_{data_type.typeName()}": F.transform(
            F.array(*raw_cols), NUMBER_PARSERS[data_type]
        )
        for data_type, raw_cols in raw_cols_by_type.items()
    }
    parsed = _block_filter_pushdown(df.withColumns(numeric_arrays))
    return parsed.selectExpr(
        *map(quoted, df.columns), f"struct({', '.join(field_exprs)}) AS record"
    )


def _block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Stop downstream filters from being pushed past this point, which would reparse every row."""
    return df.selectExpr("inline(array(struct(*)))")
