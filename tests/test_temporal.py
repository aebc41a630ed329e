"""Tests for window operators and the as-of join against hand-computed and brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lendmart.operators import temporal
from lendmart.operators.asof import asof_join
from lendmart.runtime import create_small_df
from tests.support import assert_same_rows, day, get_physical_plan, rows_of

HISTORY_SCHEMA = "who string, at date, x double"
START = day("2024-01-01")


def random_history(rng: random.Random, days: int = 60) -> list[tuple]:
    keys = {
        (rng.choice("aaabcd"), START + timedelta(rng.randrange(days)))
        for _ in range(70)
    }
    return [(*key, rng.choice([None, *map(float, range(5))])) for key in sorted(keys)]


def test_rolling_window_start_is_inclusive_regardless_of_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Australia/Sydney")
    values = {
        "2023-01-01": 10,
        "2023-02-01": None,
        "2023-04-01": 30,
        "2023-04-02": 50,
        "2023-12-01": None,
    }
    history_df = create_small_df(
        spark,
        [("a", day(event_date), x) for event_date, x in values.items()],
        HISTORY_SCHEMA,
    )
    rolling_df = temporal.compute_rolling_stats(history_df, "who", "at", ["x"], 90)
    assert rolling_df.columns == ["who", "at", "x_sum_90d", "x_avg_90d"]
    assert [row[2:] for row in rows_of(rolling_df)] == [
        (10, 10),
        (10, 10),
        (40, 20),
        (80, 40),
        (None, None),
    ]


def test_forward_fill_applies_per_column_within_each_entity(spark):
    rows = [
        ("a", 1, None, "p"),
        ("a", 2, 0.0, None),
        ("a", 3, None, ""),
        ("b", 4, None, None),
    ]
    history_df = create_small_df(
        spark, rows, "who string, at int, x double, `odd.name` string"
    )
    assert rows_of(temporal.forward_fill(history_df, "who", "at")) == [
        ("a", 1, None, "p"),
        ("a", 2, 0.0, "p"),
        ("a", 3, 0.0, ""),
        ("b", 4, None, None),
    ]
    assert rows_of(temporal.get_latest_values(history_df, "who", "at")) == [
        ("a", 3, 0.0, ""),
        ("b", 4, None, None),
    ]


@pytest.mark.parametrize("rows_per_lane", [3, 10_000])
def test_asof_join_matches_brute_force_lookup(spark, rows_per_lane):
    rng = random.Random(1)
    histories = [random_history(rng), random_history(rng)]
    rows = [
        (rng.choice([*"aaaabce", None]), START + timedelta(rng.randrange(-5, 70)))
        for _ in range(300)
    ]
    rows += [("a", None)] + [rows[0]] * 20

    def get_value_as_of(history, entity_id, as_of_date):
        candidates = [
            row
            for row in history
            if row[0] == entity_id and as_of_date is not None and row[1] <= as_of_date
        ]
        return candidates[-1][2] if candidates else None

    null_key_rows = [(None, START, 9.0), ("e", None, 9.0)]
    first_df, second_df = (
        create_small_df(spark, history + null_key_rows, HISTORY_SCHEMA)
        for history in histories
    )
    left_df = create_small_df(spark, rows, "who string, at date")
    joined_df = asof_join(
        left_df,
        [first_df, second_df.withColumnRenamed("x", "y")],
        "who",
        "at",
        rows_per_lane,
    )
    expected = [
        (*row, *(get_value_as_of(history, *row) for history in histories))
        for row in rows
    ]
    assert_same_rows(
        joined_df, create_small_df(spark, expected, f"{HISTORY_SCHEMA}, y double")
    )


def test_asof_join_distributes_identical_hot_key_rows_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(60_000, numPartitions=60).select(
        F.lit("a").alias("who"), F.lit(START).alias("at")
    )
    joined_df = asof_join(
        skewed_df,
        [create_small_df(spark, [("a", START, 1.0)], HISTORY_SCHEMA)],
        "who",
        "at",
        rows_per_lane=1000,
    )
    partition_sizes = [
        size
        for _, size in joined_df.filter("x = 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 25_000


def test_asof_join_avoids_range_join_and_sorts_once(spark):
    history_df = create_small_df(
        spark, random_history(random.Random(2)), HISTORY_SCHEMA
    )
    plan = get_physical_plan(
        asof_join(
            history_df.drop("x"),
            [history_df, history_df.withColumnRenamed("x", "y")],
            "who",
            "at",
        )
    )
    assert plan.count("Window [") == plan.count("Sort [") == 1
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan


def test_asof_join_rejects_column_name_collisions(spark):
    history_df = create_small_df(spark, [], HISTORY_SCHEMA)
    with pytest.raises(ValueError, match="columns: x"):
        asof_join(history_df, [history_df], "who", "at")


def test_rolling_stats_with_expiry_match_brute_force_as_of_any_date(spark):
    history = random_history(random.Random(3))
    rows = [
        (entity_id, START + timedelta(offset))
        for entity_id in "abcd"
        for offset in range(-2, 70)
    ]

    def compute_window_stats(entity_id, as_of_date):
        window_values = [
            x
            for row_entity_id, event_date, x in history
            if row_entity_id == entity_id and 0 <= (as_of_date - event_date).days <= 5
        ]
        non_nulls = [x for x in window_values if x is not None]
        return (
            (len(window_values), sum(non_nulls), sum(non_nulls) / len(non_nulls))
            if non_nulls
            else (len(window_values), None, None)
        )

    history_df = create_small_df(spark, history, HISTORY_SCHEMA)
    rolling_df = temporal.compute_rolling_stats_with_expiry(
        history_df, "who", "at", ["x"], 5
    )
    assert rolling_df.count() == rolling_df.select("who", "at").distinct().count()
    joined_df = asof_join(
        create_small_df(spark, rows, "who string, at date"), [rolling_df], "who", "at"
    )
    assert rows_of(joined_df.fillna(0, ["rows_in_window"])) == [
        (*row, *compute_window_stats(*row)) for row in rows
    ]

    latest_dates = {
        entity_id: event_date for entity_id, event_date, _ in history
    }.items()
    assert rows_of(
        temporal.compute_latest_rolling_stats(history_df, "who", "at", ["x"], 5)
    ) == [(*key, *compute_window_stats(*key)) for key in latest_dates]
