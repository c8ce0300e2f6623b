"""Storage for CSV files without a declared schema, with column types inferred per file.

The store has two tables regardless of the number of files. ``columns`` describes each file's
columns, and ``rows`` holds its data lines as arrays of typed ``values``. Use `read_file` to load
a single file as a regular DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.functions.csv_fields import field_text
from ratewood.operators.joins import look_up
from ratewood.sources import csv_files
from ratewood.sources.tables import read_table, table_exists, write_table
from ratewood.workspace import checkpoint, staging

_INFERRED_TYPES = ("bigint", "double", "string")
_QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line")


def store_exists(spark: SparkSession, store_path: str) -> bool:
    return table_exists(spark, f"{store_path}/rows")


def write_store(
    lines_df: DataFrame,
    store_path: str,
    quarantine_path: str,
    skipped_files_df: DataFrame,
) -> None:
    """Infer column types from all lines, then store the valid lines and quarantine the rest.

    The ``rows`` table is written last, so `store_exists` stays false after an interrupted load.
    """
    columns_df = checkpoint(csv_files.infer_column_types(lines_df))
    ordered_types_expr = "sort_array(collect_list(struct(column_no, inferred_type))).inferred_type AS types"
    layouts_df = (
        csv_files.parse_headers(lines_df)
        .join(
            columns_df.groupBy("file_name").agg(F.expr(ordered_types_expr)),
            "file_name",
            "left",
        )
        .selectExpr(
            "* EXCEPT (names)",
            "array_size(types) AS width",
            "width IS NOT NULL complete",
        )
    )
    parsed_df = (
        csv_files.extract_data_lines(lines_df, layouts_df, in_blocks=True)
        .withColumn("reason", F.expr(csv_files.REJECTION_REASON_EXPR))
        .withColumn(
            "values",
            F.when(F.isnull("reason"), F.transform("types", _build_typed_value)),
        )
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        .select("file_name", "block", "line_no", "values", "reason", "line")
    )
    with staging(lines_df.sparkSession) as materialize:
        parsed_df = materialize(csv_files.with_record_positions(parsed_df))
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(
            *_QUARANTINE_COLUMNS
        )
        write_table(
            rejected_df.union(skipped_files_df.select(*_QUARANTINE_COLUMNS)),
            quarantine_path,
            replace=True,
        )
        write_table(columns_df, f"{store_path}/columns", replace=True)
        rows_df = csv_files.number_records(parsed_df, "row_index", per_file=True)
        write_table(
            rows_df.select("file_name", "row_index", "values"), f"{store_path}/rows"
        )


def _build_typed_value(kind: Column, column_no: Column) -> Column:
    text = field_text(F.get("fields", column_no))
    return F.struct(
        *(
            F.when(kind == dtype, text.cast(dtype)).alias(f"{dtype}_value")
            for dtype in _INFERRED_TYPES
        )
    )


def read_values(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per stored line and column, with the value in its ``stored_type`` field."""
    rows_df, columns_df = (
        read_table(spark, f"{store_path}/{name}") for name in ("rows", "columns")
    )
    values_df = rows_df.selectExpr(
        "file_name", "row_index", "posexplode(values) AS (column_no, value)"
    )
    return look_up(
        values_df, columns_df, ["file_name", "column_no"], "inner"
    ).selectExpr(
        "file_name",
        "row_index",
        "column_no",
        "column_name",
        "inferred_type AS stored_type",
        "value.*",
    )


def read_file(spark: SparkSession, store_path: str, file_name: str) -> DataFrame:
    """Read a stored file as ``row_index`` plus its original columns, whose names may repeat."""
    file_filter = F.col("file_name") == file_name
    rows_df = read_table(spark, f"{store_path}/rows").filter(file_filter)
    columns = sorted(
        read_table(spark, f"{store_path}/columns").filter(file_filter).collect()
    )
    if not columns:
        raise FileNotFoundError(f"no file named {file_name!r} in {store_path}")
    value_columns = (
        F.col("values")[column.column_no][f"{column.inferred_type}_value"].alias(
            column.column_name
        )
        for column in columns
    )
    return rows_df.select("row_index", *value_columns)
