"""Test every operator and stage on synthetic nulls, duplicates, long texts, name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F
from ratewood.llm import queries
from ratewood.workspace import create_local_df
from tests.llm.support import DOCUMENT_SCHEMA, LABEL_SCHEMA, generate_text

TEXT = generate_text(1, 80)
OTHER = generate_text(2, 80)
LONG = generate_text(3, 150_000)
EDGE_CASE_ROWS = [
    (1, TEXT, "en", "web", 5),
    (1, TEXT, "en", "web", 5),
    (1, OTHER, None, None, None),
    (None, generate_text(4, 80), "de", "web", -1),
    (None, None, None, None, None),
    (2, "", "en", "", 0),
    (3, LONG, "en", "books", len(LONG)),
]
CONFLICTING_COLUMN_NAMES = """doc row data key size kept score lines line_nos spans piece fingerprint content range
    good stratum queue draw times count row_no weight doc_tokens a.b""".split()


def write_tables(spark, output_dir, rows):
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    labels = create_local_df(
        spark, [(1, 1), (1, 1), (None, 0), (3, None)][: len(rows)], LABEL_SCHEMA
    )
    pages = docs.selectExpr("*", "doc_id AS page_id", "source AS url", "text AS html")
    for name, df in {"documents": docs, "labels": labels, "pages": pages}.items():
        df.withColumns(extra_columns).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"), [])


# Maps each query to a SQL predicate and the number of result rows expected to satisfy it.
EXPECTED_BY_QUERY = {
    queries.repeated_passages: ("n_removed > 0", 2),
    queries.quality_scores: ("score BETWEEN 0 AND 1", 7),
    queries.source_mix: ("size = 0 AND taken = 0", 2),
    queries.rule_verdicts: ("kept", 5),
    queries.deduplicated_lines: ("n_removed_lines = 0", 7),
    queries.languages: ("lang_pred = 'und'", 2),
    queries.exact_copies: ("kept", 5),
    queries.page_texts: (f"n_chars IN (0, {len(LONG)})", 3),
    queries.near_copies: ("component_id = 2 AND fingerprint = repeat('0', 16)", 2),
    queries.packed_pieces: ("start = 0", 7),
}


@pytest.mark.parametrize("query", EXPECTED_BY_QUERY, ids=lambda query: query.__name__)
def test_query_handles_edge_case_rows_and_empty_input(spark, odd, empty, query):
    condition, n_rows = EXPECTED_BY_QUERY[query]
    result_df = query(spark, odd)
    empty_result_df = query(spark, empty)
    matches = [row[0] for row in result_df.selectExpr(condition).collect()]
    assert matches.count(True) == n_rows
    assert len(matches) == len(EDGE_CASE_ROWS) or query is queries.packed_pieces
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
