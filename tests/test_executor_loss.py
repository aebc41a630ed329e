"""Tests that results stay correct when simulated executor loss drops all shuffle output midway through a read."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendmart.operators.asof import asof_join
from lendmart.operators.cumulative import add_running_totals
from lendmart.operators.dedup import keep_lowest
from lendmart.operators.splits import random_split

ROWS = 6000


def salted_join(rows):
    history_df = rows.groupBy("who", "at").agg(F.max("id").alias("newest"))
    return asof_join(rows, [history_df], "who", "at", rows_per_lane=50)


def survivors(rows):
    return keep_lowest(rows, ["who", "at"])


def totals(rows):
    return add_running_totals(rows, ["who"], "id", ["at"])


def split(rows):
    return rows.withColumn(
        "part", random_split(["id"], {"train": 4, "test": 1}, seed=1)
    )


@pytest.mark.parametrize("operator", [salted_join, survivors, totals, split])
def test_shuffle_recomputation_does_not_drop_or_duplicate_rows(
    spark, configure, operator
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(ROWS, numPartitions=5).selectExpr(
        "id", "greatest(id DIV 10, 200) AS who", "id & 7 AS at"
    )
    df = df.repartition(7, "id")
    expected_counts = Counter(operator(df).collect())
    result_df = operator(df)

    spark_env = spark.sparkContext._jsc.sc().env()
    actual_counts = Counter()
    for index, row in enumerate(result_df.toLocalIterator()):
        if index == expected_counts.total() // 2:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        actual_counts[row] += 1
    assert actual_counts == expected_counts
    # Spark would abort a partially completed write rather than recompute an indeterminate input.
    assert (
        result_df._jdf.queryExecution().toRdd().outputDeterministicLevel().toString()
        != "INDETERMINATE"
    )
