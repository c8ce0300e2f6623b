"""Tests for CSV reading and parsing. All input lines, including corrupted ones, are synthetic."""

import gzip

import pytest
from pyspark.sql.types import StructType

from ratewood.functions.csv_fields import NULL_TOKENS
from ratewood.schema import CSV_LINE_SCHEMA
from ratewood.sources import csv_files
from ratewood.workspace import session_settings, create_local_df
from tests.support import assert_same_rows


def parse(spark, *lines):
    lines_df = create_local_df(
        spark,
        [("f", line_no, line) for line_no, line in enumerate(lines)],
        CSV_LINE_SCHEMA,
    )
    schema = StructType.fromDDL("id bigint, share double, note string")
    return csv_files.parse_lines(lines_df, schema).orderBy("line_no").collect()


def test_columns_resolve_to_first_matching_header_name(spark):
    (row,) = parse(
        spark, '\N{BYTE ORDER MARK}"NOTE",extra,Share,id,ID\r', " a ,x,.5,1e2,7\r"
    )
    assert (row.id, row.share, row.note, row.reason, row.line) == (
        100,
        0.5,
        " a ",
        None,
        None,
    )


def test_null_tokens_and_missing_trailing_fields_are_null(spark):
    lines = [f'{token},"{token}",{token}' for token in NULL_TOKENS]
    rows = parse(spark, "id,share,note", *lines, "NA")
    assert [(row.id, row.share, row.note, row.reason) for row in rows] == [
        (None,) * 4
    ] * 20


def test_quoted_fields_are_not_split_or_truncated(spark):
    long_note = 'say "hi", ' * 20_000
    escaped = long_note.replace('"', '""')
    rows = parse(spark, "id,share,note", '1,2,""""', f'1,2,"{escaped}"')
    assert [row.note for row in rows] == ['"', long_note]


def test_reports_first_applicable_rejection_reason(spark):
    expected_reasons = {
        '1,2,a"b': ("broken_quoting", None),
        'x,2,"a" ,4': ("broken_quoting", None),
        "x,2,a,": ("surplus_fields", None),
        "1.5,x,a": ("bad_number", "id"),
        "1,inf,a": ("bad_number", "share"),
        "id,share,note": ("bad_number", "id"),
        "\t": ("bad_number", "id"),
    }
    rows = parse(spark, "id,share,note", "", "  \r", *expected_reasons)
    assert {row.line: (row.reason, row.bad_column) for row in rows} == expected_reasons


@pytest.mark.parametrize("header", ["id,share", 'id,share,note,"x', "id, share,note"])
def test_bad_header_rejects_every_line(spark, header):
    assert [row.reason for row in parse(spark, header, "1,2,a", '"')] == [
        "bad_header"
    ] * 2


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines_by_file = {
        "big one+1%.csv": [f"line {i}\r" if i % 7 else "" for i in range(3000)],
        "later/big one+1%.csv": ["a\rb", "c"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    lines_by_file["packed.csv.gz"] = ["x", "y"]
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = csv_files.read_lines(spark, str(tmp_path))
        assert_same_rows(lines, expected)
    assert_same_rows(lines.filter("line_no > 0"), expected)
    assert_same_rows(
        csv_files.read_lines(spark, str(tmp_path / "packed.csv.gz")), expected[-2:]
    )


def test_reads_files_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Id,Gap,Mixed,My.Text,OnlyHere\n1,2,3,x,0\n2,,4,5,0\n"
    )
    (tmp_path / "b.csv").write_text("my.text,MIXED,gap,id\ny,0.5,7,3\n")
    lines_df = csv_files.read_lines(spark, str(tmp_path))

    schema = csv_files.infer_schema(lines_df)

    assert (
        schema.simpleString()
        == "struct<Id:bigint,Gap:double,Mixed:double,My.Text:string>"
    )
    valid_df = csv_files.get_valid_records(csv_files.parse_lines(lines_df, schema))
    expected = [(1, 2.0, 3.0, "x"), (2, None, 4.0, "5"), (3, 7.0, 0.5, "y")]
    assert_same_rows(valid_df.drop("file_name", "line_no"), expected)
