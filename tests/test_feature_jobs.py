"""Tests for feature job writes, skips, logging and failure recovery. All test data is synthetic."""

import logging
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendmart.jobs import incremental_refresh
from lendmart.jobs.branch_refresh import refresh_from_branches, rejected_files
from lendmart.jobs.feature_refresh import (
    FEATURE_STORE,
    SILVER_LOANS,
    SILVER_PROFILE,
    FeatureMart,
    refresh,
)
from lendmart.jobs.incremental_refresh import IncrementalMart, apply_batch
from lendmart.jobs.quarantine import quarantine_dropped_rows
from lendmart.jobs.silver_merges import (
    silver_upsert_table,
    merge_loans,
    silver_table,
    upsert_loans,
)
from lendmart.operators.rows import split_by_date
from lendmart.plans.features import pack_clicks
from lendmart.queries import features, features_sql, landing, landing_sql, steps
from lendmart.queries.inputs import FeedFolder
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    DELIVERED_AT,
    FEEDS,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
)
from lendmart.sources.merged import min_month_filter
from tests.support import (
    assert_matches_sql,
    day,
    make_feed_df,
    get_file_mtimes,
    rows_of,
    corrupt_parquet_files,
    write_sources,
)


def test_missing_source_keeps_its_bronze_table_and_overwrites_other_tables(
    spark, tmp_path, caplog
):
    mart = FeatureMart(spark, str(tmp_path / "mart"))
    sources = write_sources(tmp_path)
    assert [table.row_count for table in refresh(mart, sources)] == [
        2,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    clickstream_mtimes = get_file_mtimes(mart.table(CLICKSTREAM.name).path)

    Path(sources[ATTRIBUTES.name], "main.csv").write_text(
        "customer_id,snapshot_date,age,ssn\nc1,2024-01-01,41,\n"
    )
    statuses = refresh(mart, sources | {CLICKSTREAM.name: str(tmp_path / "absent.csv")})
    assert [table.table_name for table in statuses if table.status == "skipped"] == [
        CLICKSTREAM.name
    ]
    assert "clickstream skipped" in caplog.text
    assert get_file_mtimes(mart.table(CLICKSTREAM.name).path) == clickstream_mtimes
    assert rows_of(mart.table(FEATURE_STORE).read(), "age", "fe_1_sum_90d") == [
        (41, 5),
        (41, 5),
    ]
    assert INGESTED_AT not in mart.table(FEATURE_STORE).read().columns


@pytest.mark.parametrize(
    "content, multiline", [("", False), ("", True), ("\n\n", False)]
)
def test_source_without_header_is_treated_as_missing(
    spark, tmp_path, caplog, content, multiline
):
    mart, sources = FeatureMart(spark, str(tmp_path / "mart")), write_sources(tmp_path)
    sources = {CLICKSTREAM.name: sources[CLICKSTREAM.name]}
    refresh(mart, sources, stop_after="bronze")
    mtimes_before = get_file_mtimes(mart.root)
    Path(sources[CLICKSTREAM.name], "main.csv").write_text(content)
    assert {
        table.status
        for table in refresh(mart, sources, stop_after="bronze", multiline=multiline)
    } == {"skipped"}
    assert (
        "clickstream skipped" in caplog.text
        and get_file_mtimes(mart.root) == mtimes_before
    )


def test_reads_external_bronze_part_files_without_success_marker(
    spark, tmp_path, odd_data_dir
):
    for feed in FEEDS:
        arrow_table = pq.read_table(feed.path(odd_data_dir))
        Path(feed.path(tmp_path)).mkdir()
        for index, part in enumerate([arrow_table[:40], arrow_table[40:]]):
            pq.write_table(part, Path(feed.path(tmp_path), f"part-{index}.parquet"))
    features_df = features.gold_feature_store(spark, str(tmp_path))
    assert_matches_sql(features_df, features_sql.PACKED_FEATURE_STORE, odd_data_dir)


def test_tables_without_input_are_skipped_and_not_written(spark, tmp_path, caplog):
    mart = FeatureMart(spark, str(tmp_path / "mart"))
    sources = write_sources(tmp_path)
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").touch()
    sources[FINANCIALS.name] = str(tmp_path / "empty")
    skipped = [
        table.table_name
        for table in refresh(mart, sources)
        if table.status == "skipped"
    ]
    assert skipped == [FINANCIALS.name, SILVER_PROFILE, FEATURE_STORE]
    assert not any(Path(mart.table(name).path).exists() for name in skipped)
    levels = [
        record.levelname for record in caplog.records if record.levelno > logging.INFO
    ]
    assert levels == ["WARNING", "WARNING", "ERROR"]


def test_partially_written_table_is_ignored_and_overwritten_on_restart(spark, tmp_path):
    mart = FeatureMart(spark, str(tmp_path / "mart"))
    refresh(mart, write_sources(tmp_path), stop_after="bronze")
    bronze_mtimes = get_file_mtimes(tmp_path / "mart" / "bronze")
    partial_table_dir = Path(mart.table(SILVER_PROFILE).path)
    partial_table_dir.mkdir(parents=True)
    (partial_table_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert not mart.table(SILVER_PROFILE).exists()

    assert {table.status for table in refresh(mart, start_at="silver")} == {"written"}
    assert mart.table(SILVER_PROFILE).read().count() == 1
    assert get_file_mtimes(tmp_path / "mart" / "bronze") == bronze_mtimes


@pytest.mark.parametrize(
    "arguments",
    [{"sources": {"loans": "x"}}, {"start_at": "gold", "stop_after": "bronze"}],
)
def test_refresh_rejects_invalid_arguments(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        refresh(FeatureMart(spark, str(tmp_path)), **arguments)


def test_refresh_refuses_to_overwrite_external_bronze_tables(spark, tmp_path):
    mart = FeatureMart(
        spark, str(tmp_path / "mart"), bronze_dir=str(tmp_path / "landed")
    )
    with pytest.raises(ValueError, match="not this mart's"):
        refresh(mart, write_sources(tmp_path))


def test_branch_refresh_unions_by_name_and_records_rejected_files(spark, tmp_path):
    mart = FeatureMart(spark, str(tmp_path / "mart"))
    sources = write_sources(tmp_path)
    Path(sources[LEDGER.name], "branch.csv").write_text(
        "SNAPSHOT_DATE,Desk,loan_id,customer_id,loan_start_date\n2024-02-01,d7,L2,c1\n"
    )
    Path(sources[ATTRIBUTES.name], "no_age.csv").write_text(
        "customer_id,snapshot_date,ssn\nc1,2024-01-01,0\n"
    )
    refresh_from_branches(mart, sources)
    assert rows_of(
        mart.table(FEATURE_STORE).read(), "loan_id", "desk", "tenure", "age"
    ) == [
        ("L1", None, 12, 40),
        ("L1", None, 12, 40),
        ("L2", "d7", None, 40),
    ]
    ((path, missing_columns),) = rejected_files(mart, ATTRIBUTES).read().collect()
    assert (Path(path).name, missing_columns) == ("no_age.csv", ["age"])


def test_conflicting_branch_columns_are_prefixed_in_gold(spark, tmp_path):
    mart = FeatureMart(spark, str(tmp_path / "mart"))
    sources = write_sources(tmp_path)
    Path(sources[LEDGER.name], "main.csv").write_text(
        "loan_id,customer_id,snapshot_date,loan_start_date,debt_to_income,dataset_split,loan_ledger_dataset_split,"
        "file_path,fe_1_sum_90d,delivered_at\nL1,c1,2024-01-01,,a,b,c,d,e,f"
    )
    Path(sources[FINANCIALS.name], "main.csv").write_text(
        "customer_id,snapshot_date,annual_income,num_of_loan,outstanding_debt,debt_to_income,file_path\n"
        "c1,2024-01-01,9,1,5,g,h"
    )
    refresh_from_branches(mart, sources)
    expected = {
        "debt_to_income": 0.5,
        "dataset_split": "Train",
        "fe_1_sum_90d": 5,
        "loan_ledger_debt_to_income": "a",
        "loan_ledger_loan_ledger_dataset_split": "b",
        "loan_ledger_dataset_split": "c",
        "file_path": "d",
        "loan_ledger_fe_1_sum_90d": "e",
        "loan_ledger_delivered_at": "f",
        "profile_debt_to_income": "g",
        "profile_file_path": "h",
    }
    assert (
        mart.table(FEATURE_STORE).read().select(*expected).first().asDict() == expected
    )


def test_branch_store_without_valid_files_has_full_schema(spark, empty_data_dir):
    features_df = landing.open_schema_refresh(spark, empty_data_dir)
    assert_matches_sql(features_df, features_sql.PACKED_FEATURE_STORE, empty_data_dir)


def test_branch_store_matches_feature_store_built_from_valid_files(spark, data_dir):
    def build_valid_rows_cte(feed):
        return f"""{feed.name} AS (
            SELECT {", ".join(feed.columns)}, NULL AS delivered_at
            FROM ({landing_sql.NAMED_FIELDS}) JOIN ({landing_sql.FILE_CHECKS}) USING (feed, file_name)
            WHERE feed = '{feed.name}' AND NOT list_has_any(string_split(missing_columns, ','), {list(feed.required)}))
        """

    features_df = landing.open_schema_refresh(spark, data_dir)
    extra_columns = ["desk_code", "attributes_desk_code", "financials_desk_code"]
    assert features_df.dropna(subset=extra_columns[:1]).count() > 0 and set(
        extra_columns
    ) < set(features_df.columns)
    expected = f"WITH {', '.join(map(build_valid_rows_cte, FEEDS))} SELECT * FROM ({features_sql.PACKED_FEATURE_STORE})"
    assert_matches_sql(features_df.drop(*extra_columns), expected, data_dir)


def test_all_feed_rows_share_one_ingestion_timestamp(spark, data_dir):
    ((_, row_count),) = (
        steps.ingestion_stamp(spark, data_dir).groupBy(INGESTED_AT).count().collect()
    )
    assert row_count == steps.drop_columns(spark, data_dir).count()


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    key = {"customer_id": "A", "snapshot_date": "2024-01-01"}
    batches = [
        make_feed_df(
            spark,
            LEDGER,
            key | {"balance": "1", "delivered_at": "2024-01-01"},
            key | {"loan_id": "L"},
        ),
        make_feed_df(
            spark, LEDGER, key | {"tenure": "7", "delivered_at": "2024-03-01"}
        ),
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        table = silver_upsert_table(spark, str(tmp_path / f"order-{index}"), LEDGER)
        for batch in (*ordered_batches, ordered_batches[0]):
            upsert_loans(table, batch)
        assert rows_of(table.read(), "loan_id", "tenure", "balance") == [
            ("L", None, None),
            (None, 7, None),
        ]


def test_merge_keeps_standard_column_order_when_later_batch_adds_column(
    spark, tmp_path
):
    key = {"customer_id": "A", "snapshot_date": "2024-01-01"}
    table = silver_table(spark, str(tmp_path), LEDGER)
    other_month_row = {
        "customer_id": "B",
        "snapshot_date": "2024-02-01",
        "balance": "3",
    }
    merge_loans(
        table,
        make_feed_df(spark, LEDGER, key | {"balance": "1"}, other_month_row).drop(
            "tenure"
        ),
    )
    merge_loans(
        table, make_feed_df(spark, LEDGER, key | {"tenure": "7", "balance": "2"})
    )
    assert rows_of(table.read(), "customer_id", "tenure", "balance") == [
        ("A", 7, 2),
        ("B", None, 3),
    ]


def test_out_of_order_batches_with_missing_feeds_match_full_refresh(
    spark, tmp_path, odd_data_dir
):
    folder = FeedFolder(spark, odd_data_dir)
    mart = IncrementalMart(spark, str(tmp_path))
    feed_splits = {
        feed: list(split_by_date(folder.raw(feed), DELIVERED_AT, day("2024-10-01")))
        for feed in FEEDS
    }
    for batch_id, feeds in enumerate(
        [(LEDGER, ATTRIBUTES, CLICKSTREAM), FEEDS, (FINANCIALS,)]
    ):
        apply_batch(mart, batch_id, {feed: feed_splits[feed].pop() for feed in feeds})
    features_df = pack_clicks(mart.feature_store().drop("change_type"))
    assert_matches_sql(features_df, features_sql.PACKED_FEATURE_STORE, odd_data_dir)


def test_retried_batch_updates_imputed_median_for_other_customers(
    spark, tmp_path, monkeypatch
):
    def make_profile_batch(ages):
        rows = [
            {"customer_id": cid, "snapshot_date": "2024-01-01", "age": age}
            for cid, age in ages.items()
        ]
        return {
            feed: make_feed_df(spark, feed, *rows) for feed in (ATTRIBUTES, FINANCIALS)
        }

    def make_loan_batch(*keys):
        return {
            LEDGER: make_feed_df(
                spark,
                LEDGER,
                *({"customer_id": cid, "snapshot_date": dt} for cid, dt in keys),
            )
        }

    def raise_interrupt(*_):
        raise InterruptedError

    mart = IncrementalMart(spark, str(tmp_path))
    batch_1 = make_profile_batch({"imputed": None, "known": "30"}) | make_loan_batch(
        ("imputed", "2024-02-01"), ("known", "2024-03-01")
    )
    apply_batch(mart, 1, batch_1)
    batch_2 = make_profile_batch({"x": "60", "y": "70"}) | make_loan_batch(
        ("known", "2024-04-01")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental_refresh, "_update_features", raise_interrupt)
        apply_batch(mart, 2, batch_2)
    with pytest.raises(ValueError, match="batch 2 was stopped"):
        apply_batch(mart, 3, {})

    assert apply_batch(mart, 2, batch_2)
    assert mart.table(SILVER_LOANS).read().count() == 3
    assert rows_of(
        mart.feature_store(), "customer_id", "snapshot_date", "age", "change_type"
    ) == [
        ("imputed", day("2024-02-01"), 60, "updated"),
        ("known", day("2024-03-01"), 30, "unchanged"),
        ("known", day("2024-04-01"), 30, "inserted"),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert not apply_batch(mart, 2, batch_2)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_batch_skips_old_bronze_and_prunes_earlier_gold_partitions(
    spark, tmp_path
):
    mart = IncrementalMart(spark, str(tmp_path))
    initial_rows = [
        {"customer_id": cid, "snapshot_date": f"2024-0{month}-01"}
        for cid in "AB"
        for month in (1, 3, 4)
    ]
    apply_batch(
        mart, 1, {feed: make_feed_df(spark, feed, *initial_rows) for feed in FEEDS}
    )
    corrupt_parquet_files(tmp_path, "bronze/")
    corrupt_parquet_files(tmp_path / "gold", "month=2024-01-01")
    late_click = {"customer_id": "A", "snapshot_date": "2024-03-20", "fe_1": "4"}
    apply_batch(mart, 2, {CLICKSTREAM: make_feed_df(spark, CLICKSTREAM, late_click)})
    feature_table = mart.table(FEATURE_STORE)
    assert rows_of(feature_table.changes.read(), "customer_id", "snapshot_date") == [
        ("A", day("2024-04-01"))
    ]
    recent_df = feature_table.read(
        lambda df: df.filter(min_month_filter(day("2024-03-01")))
    )
    assert rows_of(recent_df, "fe_1_sum_90d") == [(0,), (0,), (0,), (4,)]


def test_dropped_rows_are_quarantined_with_raw_values(spark, tmp_path):
    key = {"customer_id": "A", "snapshot_date": "2024-01-01"}
    attribute_rows = [key | {"age": "30_"}] * 3 + [
        key | {"age": "31"},
        {"age": "32"},
        key | {"customer_id": "B"},
    ]
    bronze_dfs = {feed: make_feed_df(spark, feed, key) for feed in FEEDS}
    bronze_dfs[ATTRIBUTES] = make_feed_df(spark, ATTRIBUTES, *attribute_rows)
    assert (ATTRIBUTES.name, 6, 1, 3, 1, 1) in rows_of(
        quarantine_dropped_rows(spark, bronze_dfs, str(tmp_path))
    )
    assert rows_of(
        spark.read.parquet(ATTRIBUTES.path(tmp_path)),
        "customer_id",
        "age",
        "reason",
        "copies",
    ) == [
        ("A", "30_", "repeat", 2),
        ("A", "31", "repeat", 1),
        ("B", None, "unmatched", 1),
        (None, "32", "bad_key", 1),
    ]
