import pytest

from ratewood.llm import queries, queries_sql
from ratewood.llm.exact_dedup import (
    _sample_range_boundaries,
    drop_exact_copies,
    find_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_matches_sql


def test_ignores_ascii_case_only(spark):
    texts = ["Été", "ÉTé", "été", "abc", "ABC", "abc ", "abc\0", None, ""]
    actual = collect_by_id(find_exact_duplicates(documents(spark, texts)))
    assert [actual[i].keep_id for i in range(9)] == [0, 0, 2, 3, 3, 5, 6, 7, 7]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_skewed_group_is_split_across_ranges_and_merged(spark, keep, best):
    prefix = generate_text(0, 20)
    texts = [
        f"{prefix} {generate_text(i % 200 if i % 3 else -1.5, 9)}" for i in range(900)
    ]
    docs = documents(
        spark, [text.upper() if i % 2 else text for i, text in enumerate(texts)]
    )

    actual = collect_by_id(find_exact_duplicates(docs, keep, range_bytes=8000))

    contents = [boundary[:-16] for boundary in _sample_range_boundaries(docs, 8000)]
    assert max(map(contents.count, contents)) > 5
    for ids in brute_force.group_rows(range(900), texts.__getitem__, int).values():
        assert all(actual[i][1:4] == (best(ids), len(ids), i == best(ids)) for i in ids)


def test_keeps_one_duplicate_row_and_prefers_non_null_id(spark):
    docs = documents(spark, ["a", "a", "A", "b", "b"], doc_id=[4, 4, None, None, None])
    deduped_df = drop_exact_copies(docs).orderBy("text")
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in deduped_df.collect()] == [(4, "a"), (None, "b")]
    assert find_exact_duplicates(docs).filter("kept").count() == 2


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_copies(spark, corpus), queries_sql.EXACT_DUPLICATES_SQL, corpus
    )
