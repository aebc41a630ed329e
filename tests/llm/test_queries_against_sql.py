import duckdb
import pyarrow as pa
import pytest

from lendmart.llm import queries, queries_sql
from lendmart.runtime import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_table

CASES = [
    (queries.exact_copies, queries_sql.EXACT_COPIES),
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
]


def write_tables(spark, output_dir, doc_rows, page_rows) -> str:
    documents(spark, doc_rows).write.parquet(str(output_dir / "documents.parquet"))
    create_small_df(
        spark, page_rows, "page_id long, url string, html string"
    ).write.parquet(str(output_dir / "pages.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write an edge-case corpus with duplicate page payloads on both sides of the WARC revisit size threshold."""
    payloads = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        "é" * 499,
        "<p>\r\n\r\n" * 400,
    ]
    pages = [
        (page_id, None if page_id % 2 else "http://a.example/", payloads[page_id % 7])
        for page_id in range(1500)
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        EDGE_CASE_ROWS,
        [*pages, (-4, "", "y" * 2000)],
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.mark.parametrize("folder", ["data_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.register(
                table_name, queries.read_table(spark, folder, table_name).toArrow()
            )
        assert_same_table(query(spark, folder).toArrow(), pa.table(connection.sql(sql)))
