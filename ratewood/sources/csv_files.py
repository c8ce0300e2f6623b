"""Read and parse CSV files that each have their own header.

Files are loaded into a DataFrame of ``(file_name, line_no, line)``. All further processing is
line by line, so one large file is parsed with the same parallelism as many small ones.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ratewood.functions.csv_fields import field_text, split_fields, unquoted
from ratewood.functions.numbers import parse_double, parse_plain_integer
from ratewood.functions.values import literal_array, quoted
from ratewood.operators.joins import fits_broadcast, look_up
from ratewood.operators.parsing import with_typed_record
from ratewood.schema import POLICY_SCHEMA
from ratewood.sources import files
from ratewood.workspace import (
    Stage,
    checkpoint,
    create_local_df,
    repartition_if_needed,
    stage,
    get_compute_partition_count,
)

log = logging.getLogger(__name__)

REJECTION_COLUMNS = ("reason", "bad_column", "line")
REJECTION_REASON_EXPR = """CASE
    WHEN NOT complete THEN 'bad_header'
    WHEN fields IS NULL THEN 'broken_quoting'
    WHEN size(fields) > width THEN 'surplus_fields'
END"""

_REJECTED_DDL = (
    "file_name string, line_no long, reason string, bad_column string, line string"
)
_MAX_LINES_PER_BLOCK = 1 << 20

# Not reported as skipped: Spark/Hadoop metadata, and partition directories, which Spark does read.
_SKIP_REPORT_EXCLUSIONS = re.compile(
    r"(^|/)((_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)($|/)|_[^/]*=[^/]*$)"
)

_BYTE_ORDER_MARK = r"^\x{FEFF}"
_STRIP_CR_EXPR = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def scan_blocks(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, source: str
) -> DataFrame:
    """Read lines from a file or directory, with their relative file name and block offset."""
    root = files.qualify_path(spark, source)
    if files.is_file(spark, source):
        root, _, file_name = root.rpartition("/")
        if file_name[0] in "_." and not _SKIP_REPORT_EXCLUSIONS.search(file_name):
            raise ValueError(
                f"Spark cannot read {source}, whose name begins with '_' or '.'"
            )
    file_path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return reader.text(source, lineSep="\n", recursiveFileLookup=True).select(
        F.replace(file_path, F.lit(f"{root}/")).alias("file_name"),
        F.expr("_metadata.file_block_start AS block"),
        F.expr("value AS line"),
    )


def with_line_positions(blocks_df: DataFrame) -> DataFrame:
    """Add a ``place`` column to the output of `scan_blocks`, consecutive within each block.

    Materialize or cache the result. Block boundaries depend on the number of available cores, so
    a rescan after executor loss might split the files differently.
    """
    return blocks_df.withColumn("place", F.monotonically_increasing_id())


def number_lines(positioned_df: DataFrame) -> DataFrame:
    """Number the lines from `with_line_positions` from 1 per file, without shuffling them."""
    block_stats_df = positioned_df.groupBy("file_name", "block").agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = block_stats_df.select(
        "file_name", "block", (last_line_no - F.col("last_place")).alias("shift")
    )
    joined_df = look_up(
        positioned_df, checkpoint(offsets_df), ["file_name", "block"], "inner"
    )
    passthrough_columns = map(quoted, positioned_df.drop("file_name", "place").columns)
    return joined_df.selectExpr(
        "file_name", "place + shift AS line_no", *passthrough_columns
    )


def read_lines(
    spark: SparkSession, source: str, materialize: Stage = stage
) -> DataFrame:
    """Read numbered lines from a CSV file or directory, excluding files in `list_skipped_files`."""
    return number_lines(
        materialize(with_line_positions(scan_blocks(spark, spark.read, source)))
    ).drop("block")


def list_skipped_files(spark: SparkSession, source: str | None) -> DataFrame:
    """List the hidden files and directories Spark skips, using the `get_rejected_lines` schema."""
    hidden_entries = files.list_hidden_entries(spark, source) if source else ()
    skipped_names = [
        name for name in hidden_entries if not _SKIP_REPORT_EXCLUSIONS.search(name)
    ]
    for name in skipped_names:
        log.warning("%s is not loaded, because its name begins with '_' or '.'", name)
    rows = [(name, None, "hidden_name", None, None) for name in skipped_names]
    return create_local_df(spark, rows, _REJECTED_DDL)


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number and column ``names`` (null for malformed quoting)."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.expr("min(line_no) AS header_no"), F.expr("min_by(line, line_no) AS line")
    )
    text_df = first_lines_df.withColumn(
        "text", F.regexp_replace(F.expr(_STRIP_CR_EXPR), _BYTE_ORDER_MARK, "")
    )
    fields_df = text_df.withColumn("fields", split_fields("text"))
    return fields_df.select(
        "file_name", "header_no", F.transform("fields", unquoted).alias("names")
    )


def _resolve_header_layouts(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Match each file's header against the schema.

    ``width`` is the header's field count, ``places`` holds the index of each schema column, and
    ``complete`` is true if all schema columns are present.
    """
    # Match by regex, because the first call to lower() takes seconds to initialize per executor.
    patterns = literal_array(
        [rf"(?iu)^{re.escape(name)}\z" for name in schema.names], "string"
    )
    index_expr = (
        "int(array_position(transform(names, name -> name RLIKE pattern), true)) - 1"
    )
    return (
        parse_headers(lines_df)
        .withColumn("patterns", patterns)
        .selectExpr(
            "file_name",
            "header_no",
            "array_size(names) AS width",
            f"transform(patterns, pattern -> {index_expr}) AS places",
        )
        .selectExpr("*", "coalesce(array_min(places) >= 0, false) AS complete")
    )


def _partition_by_block(lines_df: DataFrame, sort_column: str) -> DataFrame:
    partitioned_df = lines_df.repartition(
        get_compute_partition_count(lines_df.sparkSession), "file_name", "block"
    )
    return partitioned_df.sortWithinPartitions("file_name", "block", sort_column)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    text_df = lines_df.selectExpr(
        "*", f"{_STRIP_CR_EXPR} AS text", "trim(text) = '' AS is_blank"
    )
    return text_df.withColumn("fields", split_fields("text"))


def extract_data_lines(
    lines_df: DataFrame, layouts_df: DataFrame, *, in_blocks: bool = False
) -> DataFrame:
    """Return the non-blank lines after the header, with their ``fields`` and file layout.

    With ``in_blocks``, each ``block`` of consecutive lines is sorted within a single partition.
    """
    if not in_blocks:
        lines_df = repartition_if_needed(
            lines_df, "file_name", F.expr("line_no DIV 256")
        )
    joined_df = look_up(lines_df, checkpoint(layouts_df), ["file_name"], "inner")
    if in_blocks:
        target_block_size = lines_df.count() // (
            8 * get_compute_partition_count(lines_df.sparkSession)
        )
        block_id = F.expr(
            f"line_no DIV {min(target_block_size + 1, _MAX_LINES_PER_BLOCK)}"
        )
        joined_df = _partition_by_block(
            joined_df.withColumn("block", block_id), "line_no"
        )
    return _with_fields(joined_df).filter("line_no > header_no AND NOT is_blank")


def parse_lines(lines_df: DataFrame, schema: StructType = POLICY_SCHEMA) -> DataFrame:
    """Parse data lines against a schema, matching columns by header name.

    Matching ignores case and column order. The first match is used, and extra columns are dropped.

    Returns:
        ``file_name``, ``line_no``, the schema columns, and `REJECTION_COLUMNS`, which are null
        for valid records. ``reason`` is the first failed check, in the order ``bad_header``,
        ``broken_quoting``, ``surplus_fields``, ``bad_number``.
    """
    return _cast_records(
        extract_data_lines(lines_df, _resolve_header_layouts(lines_df, schema)),
        schema,
        "line_no",
    )


def load_lines(lines_df: DataFrame, materialize: Stage) -> DataFrame:
    """Parse policy lines as in `parse_lines` and materialize them once for `number_records`."""
    fields_df = extract_data_lines(
        lines_df, _resolve_header_layouts(lines_df, POLICY_SCHEMA), in_blocks=True
    )
    return materialize(
        with_record_positions(
            _cast_records(fields_df, POLICY_SCHEMA, "block", "line_no")
        )
    )


def load_files(spark: SparkSession, source: str, materialize: Stage) -> DataFrame:
    """Like `load_lines`, but read directly from files, whose ordered lines need no shuffle.

    Line numbers are assigned after materialization, so headers and blank lines are materialized
    too. Neither can be mistaken for a valid record.
    """
    positioned_df = with_line_positions(scan_blocks(spark, spark.read, source))
    first_blocks_df = positioned_df.filter("block = 0").withColumnRenamed(
        "place", "line_no"
    )
    layouts_df = checkpoint(_resolve_header_layouts(first_blocks_df, POLICY_SCHEMA))
    if fits_broadcast(layouts_df):
        joined_df = positioned_df.join(F.broadcast(layouts_df), "file_name")
    else:
        joined_df = _partition_by_block(
            look_up(materialize(positioned_df), layouts_df, ["file_name"], "inner"),
            "place",
        )
    parsed_df = _cast_records(
        _with_fields(joined_df), POLICY_SCHEMA, "block", "place", "is_blank"
    )
    parsed_df = parsed_df.withColumn("reason", F.expr("if(is_blank, 'blank', reason)"))
    numbered_df = number_lines(materialize(with_record_positions(parsed_df)))
    return numbered_df.filter("line_no > 1 AND NOT is_blank").drop("is_blank")


def with_record_positions(parsed_df: DataFrame) -> DataFrame:
    """Add a ``record_place`` column that is consecutive over each partition's valid records.

    The caller must materialize the result.
    """
    # The counter only increments on rows where it is evaluated, so rejected rows leave no gaps.
    position = F.when(F.isnull("reason"), F.monotonically_increasing_id())
    return parsed_df.withColumn("record_place", position)


def number_records(
    parsed_df: DataFrame, output_column: str, *, per_file: bool = False
) -> DataFrame:
    """Number valid records from 0 in file and line order, without shuffling them.

    Only the per-block counts are shuffled. Their running total is joined back as an offset.
    """
    valid_df = parsed_df.filter("reason IS NULL")
    block_stats_df = valid_df.groupBy("file_name", "block").agg(
        F.count("*").alias("n_records"), F.max("record_place").alias("last_place")
    )
    block_window = Window.partitionBy(["file_name"] if per_file else []).orderBy(
        "file_name", "block"
    )
    offset = F.sum("n_records").over(block_window) - 1 - F.col("last_place")
    offsets_df = checkpoint(
        block_stats_df.select("file_name", "block", offset.alias(output_column))
    )
    joined_df = look_up(valid_df, offsets_df, ["file_name", "block"], "inner")
    return joined_df.withColumn(
        output_column, F.col(output_column) + F.col("record_place")
    )


def _cast_records(
    fields_df: DataFrame, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    raw_values = F.transform("places", lambda index: field_text(F.get("fields", index)))
    fields_df = fields_df.select(
        "file_name",
        *passthrough_columns,
        "line",
        F.expr(REJECTION_REASON_EXPR).alias("flaw"),
        raw_values.alias("texts"),
    )
    cast_failure_cases = " ".join(
        f"WHEN texts[{i}] IS NOT NULL AND record.{quoted(name)} IS NULL THEN {i}"
        for i, name in enumerate(schema.names)
    )
    typed_df = with_typed_record(fields_df, schema).selectExpr(
        "*", f"CASE {cast_failure_cases} END AS refused"
    )
    failed_column = literal_array(schema.names, "string")[F.col("refused")]
    return typed_df.select(
        "file_name",
        *passthrough_columns,
        "record.*",
        F.expr(
            "if(flaw IS NULL AND refused IS NOT NULL, 'bad_number', flaw) AS reason"
        ),
        F.when(F.isnull("flaw"), failed_column).alias("bad_column"),
        F.expr("if(flaw IS NULL AND refused IS NULL, NULL, line) AS line"),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop(*REJECTION_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", *REJECTION_COLUMNS
    )


def _infer_type_code(text: Column) -> Column:
    """Return a type code: 0 for null, 1 for a plain integer, 2 for other numbers, 3 for text."""
    return (
        F.when(text.isNull(), "0")
        .when(parse_plain_integer(text).isNotNull(), "1")
        .when(parse_double(text).isNotNull(), "2")
        .otherwise("3")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, for use when no schema is declared.

    A column is ``bigint`` if it contains only plain integers and no nulls, ``double`` if all its
    values are numeric, and ``string`` otherwise. All well-formed lines are used, without sampling.
    Lines are aggregated by type signature before being exploded into one row per column.
    """
    valid_headers_df = checkpoint(parse_headers(lines_df).filter("names IS NOT NULL"))
    layouts_df = valid_headers_df.selectExpr(
        "file_name", "header_no", "size(names) AS width"
    )
    type_signature = F.array_join(
        F.transform(F.transform("fields", field_text), _infer_type_code), ""
    )
    type_codes_expr = (
        "if(length(pattern) <= width, regexp_extract_all(pattern, '(.)'), NULL)"
    )
    column_stats_df = (
        extract_data_lines(lines_df, layouts_df)
        .groupBy("file_name", "width", type_signature.alias("pattern"))
        .agg(F.count("*").alias("n_lines"))
        .selectExpr(
            "file_name",
            "n_lines",
            f"posexplode({type_codes_expr}) AS (column_no, digit)",
        )
        .groupBy("file_name", "column_no")
        .agg(
            F.expr("sum(n_lines) AS n_fields"),
            F.expr("sum(n_lines) FILTER (WHERE digit != '0') AS n_values"),
            F.expr("max(int(digit)) AS widest"),
        )
    )
    return (
        valid_headers_df.selectExpr(
            "file_name", "posexplode(names) AS (column_no, column_name)"
        )
        .join(column_stats_df, ["file_name", "column_no"], "left")
        .fillna(0, ["n_fields", "n_values", "widest"])
        .withColumn("n_rows", F.max("n_fields").over(Window.partitionBy("file_name")))
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            """CASE
                WHEN n_rows = 0 OR widest = 3 THEN 'string'
                WHEN n_values = n_rows AND widest = 1 THEN 'bigint'
                ELSE 'double'
            END AS inferred_type""",
            "n_rows",
            "n_rows - n_values AS n_nulls",
        )
    )


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer a schema for `parse_lines` from the columns common to all files, widening types."""
    column_types_df = checkpoint(infer_column_types(lines_df))
    # The three type names sort alphabetically from narrowest to widest, so max() picks the widest.
    merged_types_df = column_types_df.groupBy(F.lower("column_name")).agg(
        F.expr("min(struct(file_name, column_no, column_name)) AS first"),
        F.expr(
            "coalesce(max(inferred_type) FILTER (WHERE n_rows > 0), 'string') AS type"
        ),
        F.countDistinct("file_name").alias("n_files"),
    )
    n_files = column_types_df.select(F.countDistinct("file_name")).scalar()
    common_columns = (
        merged_types_df.filter(F.col("n_files") == n_files)
        .select("first", "type")
        .collect()
    )
    return StructType(
        [
            StructField(column.column_name, _INFERRED_TYPES[type_name])
            for column, type_name in sorted(common_columns)
        ]
    )
