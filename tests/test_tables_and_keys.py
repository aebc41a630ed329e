"""Tests for column, row, deduplication, skew and change detection operators."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendmart.operators import columns, rows, skew
from lendmart.operators.changes import get_changed_rows
from lendmart.operators.dedup import (
    keep_latest,
    keep_lowest,
    find_key_conflicts,
    build_key_filter,
    find_duplicate_keys,
    filter_by_skewed_keys,
    filter_by_keys,
)
from lendmart.runtime import create_small_df
from tests.support import day, get_physical_plan, rows_of

NAN = float("nan")


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_lowest_preserves_whole_row_and_sorts_nulls_last(spark, partitions):
    duplicates = [(None, "a", "k"), (2.0, "a", "k"), (1.0, None, "k"), (1.0, "z", "k")]
    duplicates += [(5.0, "b", None), (4.0, None, None)]
    df = create_small_df(
        spark, duplicates, "x double, `y.z` string, key string"
    ).repartition(partitions)
    assert rows_of(keep_lowest(df, ["key"])) == [(1.0, "z", "k"), (4.0, None, None)]


def test_keep_lowest_partially_aggregates_before_shuffle(spark):
    plan = get_physical_plan(
        keep_lowest(spark.range(9).selectExpr("id DIV 3 AS key", "id"), ["key"])
    )
    assert plan.index("Exchange") < plan.index("partial_min")


def test_keep_latest_has_microsecond_precision_and_breaks_ties_by_lowest_row(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 1, microsecond=1)
    versions = [
        ("k", 1, earlier),
        ("k", None, later),
        ("k", 0, None),
        ("t", 2, later),
        ("t", 1, later),
    ]
    df = create_small_df(spark, versions, "key string, x int, at timestamp_ntz")
    assert rows_of(keep_latest(df, ["key"], "at")) == [
        ("k", None, later),
        ("t", 1, later),
    ]


def test_key_conflicts_include_only_keys_with_differing_rows(spark):
    duplicates = [("same", "a", "b")] * 2 + [("k", "a", "b")] * 2 + [("k", "a", None)]
    assert rows_of(
        find_key_conflicts(
            create_small_df(spark, duplicates, "key string, x string, y string"),
            ["key"],
        )
    ) == [("k", 3, 2, "y")]


def test_filter_by_keys_uses_aqe_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "string(greatest(id, 29999)) AS key", "md5(string(id)) AS x"
    )
    matched_df = filter_by_keys(df, find_duplicate_keys(df, ["key"]))
    assert len(matched_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(matched_df)


def test_salted_join_distributes_hot_key_without_losing_rows(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", ["id"], "left")
    assert rows_of(joined_df, "id", "value") == rows_of(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_broadcasts_only_tables_within_size_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("lendmart.runtime.MAX_BROADCAST_BYTES", 1000)
    plans = [
        get_physical_plan(
            spark.range(9).join(skew.broadcast_if_small(spark.range(size)), "id")
        )
        for size in (10, 1000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_key_filters_match_rows_with_or_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("lendmart.runtime.MAX_BROADCAST_BYTES", broadcast_limit)
    df = spark.range(3000).selectExpr(
        "id", "greatest(id, 999) AS who", "string(NULL) AS loan"
    )
    keys_df = df.filter("who BETWEEN 999 AND 1299").select("who", "loan").distinct()
    for matched_df in (
        filter_by_skewed_keys(df, keys_df),
        build_key_filter(keys_df, "who")(df),
    ):
        assert rows_of(matched_df) == rows_of(df.filter("id < 1300"))


def test_change_detection_ignores_rounding_errors_and_matches_null_keys(spark):
    before_df = create_small_df(
        spark,
        [("noise", 1.0), ("gone", 1.0), ("null", None), (None, 1.0)],
        "key string, x double",
    )
    after_rows = [
        ("noise", 1 + 1e-12),
        ("gone", None),
        ("null", None),
        (None, 1.001),
        ("new", 0.0),
    ]
    changes = get_changed_rows(
        before_df, create_small_df(spark, after_rows, "key string, x double"), ["key"]
    )
    assert rows_of(changes, "key", "change_type") == [
        ("gone", "updated"),
        ("new", "inserted"),
        (None, "updated"),
    ]


def test_enforce_schema_casts_columns_keeps_extras_and_rejects_missing(spark):
    df = create_small_df(
        spark, [("6.5", "n/a", "1_")], "n string, d string, other string"
    )
    assert rows_of(columns.enforce_schema(df, {"n": "int", "d": "date"})) == [
        (6, None, "1_")
    ]
    with pytest.raises(columns.MissingColumnsError, match="absent, gone"):
        columns.enforce_schema(df, {"absent": "int", "n": "int", "gone": "date"})


def test_nulls_are_filled_in_numeric_or_named_columns_only(spark):
    df = create_small_df(
        spark,
        [(None, NAN, None, None, None)],
        "i int, x double, m decimal(9,2), s string, d date",
    )
    assert (columns.numeric_columns(df), columns.string_columns(df)) == (
        ["i", "x", "m"],
        ["s"],
    )
    assert rows_of(columns.fill_nulls(df)) == [(0, 0, 0, None, None)]
    assert rows_of(columns.fill_nulls(df, ["x"])) == [(None, 0, None, None, None)]


def test_filter_by_dates_supports_string_and_date_columns(spark):
    string_df = create_small_df(
        spark,
        [("2024-07-01",), ("2024-7-1",), ("2024-08-01",), (None,)],
        "snapshot_date string",
    )
    assert rows_of(rows.filter_by_dates(string_df, [day("2024-07-01")])) == [
        ("2024-07-01",)
    ]
    assert rows.collect_distinct_dates(string_df) == [
        day("2024-07-01"),
        day("2024-08-01"),
    ]
    for df in (string_df, columns.enforce_schema(string_df, {"snapshot_date": "date"})):
        assert [
            rows.filter_by_dates(df, dates).count()
            for dates in (None, ["2024-08-01"], [])
        ] == [2, 1, 0]


def test_add_timestamp_uses_same_value_for_all_rows(spark):
    df = spark.range(1000, numPartitions=8)
    assert rows.add_timestamp(df, "at").select("at").distinct().count() == 1
    assert rows.add_timestamp(df, "at", datetime(2024, 1, 2, 3)).first().at == datetime(
        2024, 1, 2, 3
    )


def test_first_rows_is_independent_of_partitioning(spark):
    df = create_small_df(spark, [("b",), (None,), ("a",), ("B",), ("a",)], "x string")
    for partitions in (1, 4):
        assert rows_of(rows.first_rows(df.repartition(partitions), 3)) == [
            ("B",),
            ("a",),
            ("a",),
        ]
