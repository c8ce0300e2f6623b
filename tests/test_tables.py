import uuid
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratewood.operators.prepare import MissingColumnError
from ratewood.schema import POLICY_SCHEMA
from ratewood.sources import tables
from ratewood.sources.publishing import Batch
from tests.support import assert_same_rows, make_policies_df


def new_jdbc_location():
    return f"jdbc:derby:memory:tests;create=true#t{uuid.uuid4().hex}"


@pytest.fixture(params=["folder", "catalog", "database"])
def location(request, tmp_path):
    return {
        "folder": str(tmp_path / "table"),
        "catalog": f"catalog:t{uuid.uuid4().hex}",
        "database": new_jdbc_location(),
    }[request.param]


def make_failing_df(spark):
    return spark.range(8).withColumn(
        "id", F.expr("if(id = 7, raise_error('stopped'), id)")
    )


def test_overwrite_requires_replace_flag(spark, location):
    assert not tables.table_exists(spark, location)
    tables.write_table(spark.range(5), location)
    with pytest.raises(tables.TableExistsError):
        tables.write_table(spark.range(7, 9), location)
    assert_same_rows(tables.read_table(spark, location), spark.range(5))

    tables.write_table(spark.range(7, 9), location, replace=True)
    assert_same_rows(tables.read_table(spark, location), spark.range(7, 9))


def test_table_can_be_overwritten_with_rows_derived_from_it(spark, location):
    tables.write_table(spark.range(5), location)
    doubled_df = tables.read_table(spark, location).selectExpr("2 * id AS id")
    tables.write_table(doubled_df, location, replace=True)
    assert_same_rows(tables.read_table(spark, location), spark.range(0, 10, 2))


def test_read_reports_missing_schema_column(spark, location):
    tables.write_table(make_policies_df(spark, [{}]).drop("vehgas"), location)
    with pytest.raises(MissingColumnError, match="vehgas"):
        tables.read_table(spark, location, POLICY_SCHEMA)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(make_failing_df(spark), location)
    assert not tables.table_exists(spark, location)
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, location)

    tables.write_table(spark.range(3), location)
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(make_failing_df(spark), location, replace=True)
    assert_same_rows(tables.read_table(spark, location), spark.range(3))


def test_plain_parquet_directory_is_a_table_only_when_complete(spark, tmp_path):
    complete_dir = tmp_path / "finished"
    incomplete_dir = tmp_path / "unfinished"
    spark.range(3).write.parquet(str(complete_dir))
    incomplete_dir.mkdir()
    (incomplete_dir / "part-00000.parquet").touch()
    assert tables.table_exists(spark, str(complete_dir))
    with pytest.raises(tables.IncompleteTableError):
        tables.table_exists(spark, str(incomplete_dir))


def test_write_batch_is_idempotent_with_multiple_writers(spark, tmp_path):
    location = str(tmp_path)
    make_batch = partial(Batch, "own")
    tables.write_batch(spark.range(90, 91), location, Batch("other", 1))
    for batch_id, is_full in [
        (1, False),
        (1, False),
        (2, False),
        (3, True),
        (4, False),
        (2, False),
    ]:
        tables.write_batch(
            spark.range(batch_id, batch_id + 1),
            location,
            make_batch(batch_id),
            is_full=is_full,
        )
    assert_same_rows(tables.read_table(spark, location), [(3,), (4,)])
    assert_same_rows(
        tables.read_before_batch(spark, location, make_batch(3)), [(1,), (2,)]
    )
    assert tables.read_before_batch(spark, location, make_batch(1)) is None


def test_jdbc_write_deduplicates_rows_committed_twice(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_with_duplicate_commit(writer, url, table, mode):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode)
        original_jdbc(writer, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicate_commit)
    location = new_jdbc_location()
    tables.write_table(spark.range(5), location)
    assert_same_rows(tables.read_table(spark, location), spark.range(5))


def test_partitioned_jdbc_read_returns_all_rows_unchanged(spark):
    edge_cases = [
        {"idpol": None, "area": ""},
        {"area": "A "},
        {"area": None},
        {"region": "\xe9" * 40_000},
    ]
    df = make_policies_df(spark, edge_cases + [{}] * 40 + [{"idpol": 5}] * 20).drop(
        "row_no"
    )
    location = new_jdbc_location()
    tables.write_table(df, location)

    stored_df = tables.read_table(spark, location, POLICY_SCHEMA)

    assert stored_df.rdd.getNumPartitions() > 1
    assert_same_rows(stored_df, df)
