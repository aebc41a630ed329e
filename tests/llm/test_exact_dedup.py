import pytest
from pyspark.sql import functions as F

from lendmart.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    md5_bytes,
)
from tests.llm.samples import EDGE_CASE_ROWS, INVALID_ID_ROWS, documents
from tests.support import rows_of

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def colliding_hash(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize(
    "keep, choose, content_hash",
    [("smallest", min, md5_bytes), ("largest", max, colliding_hash)],
)
def test_groups_by_exact_content_despite_hash_collisions(
    spark, keep, choose, content_hash
):
    rows = EDGE_CASE_ROWS + [
        (1000 + i, "hot" if i % 3 else f"text {i // 6}") for i in range(900)
    ]
    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for _, text in rows
    ]
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for (doc_id, _), ids in zip(rows, groups)
    ]
    assert rows_of(
        find_duplicate_groups(documents(spark, rows), keep, content_hash),
        *RESULT_COLUMNS,
    ) == sorted(expected)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, [*INVALID_ID_ROWS, (None, "twice"), (None, "twice"), (8, None), (9, "")]
    )
    assert rows_of(find_duplicate_groups(docs_df), *RESULT_COLUMNS) == [
        *[(1, 1, 2, True)] * 2,
        (2, 2, 1, True),
        (2, 2, 2, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (None, 2, 2, False),
        *[(None, None, 2, True)] * 2,
    ]
    expected_df = documents(spark, [*INVALID_ID_ROWS[1:4], (8, None), (None, "twice")])
    assert rows_of(drop_exact_duplicates(docs_df)) == rows_of(expected_df)


def test_empty_corpus_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
