"""As-of (point-in-time) join with salting for skewed keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import columns_except
from lendmart.operators.rows import drop_null_keys, union_all

ROWS_PER_SALT_BUCKET = 10_000

# Caps the size of the broadcast table of skewed entities. Any entity beyond the cap holds less than
# 1/100,000 of the rows and is still joined correctly, in a single salt bucket.
MAX_SKEWED_ENTITIES = 100_000


def asof_join(
    df: DataFrame,
    histories: Sequence[DataFrame],
    by: str,
    on: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each row to each history's latest record for the same entity, dated on or before that row.

    Each history must have at most one record per entity and date. The whole record is used, including nulls;
    forward-fill the history first to get each column's latest non-null value. Unmatched rows are kept with nulls.

    All inputs are merged in one shuffle and sort, and the wide result is only assembled afterwards. Skewed
    entities are salted into buckets, with their histories replicated to each bucket. Detecting skew takes a pass
    over ``df``, unless ``row_counts`` has the entity key and a ``count`` that sums to roughly each entity's row count.
    """
    payloads = [columns_except(history, (by, on)) for history in histories]
    _check_column_collisions([df.columns, *payloads])
    struct_cols = [f"_history_{index}" for index in range(len(histories))]
    packed_histories = [
        drop_null_keys(history, (by, on)).selectExpr(
            quoted(by),
            quoted(on),
            f"struct({', '.join(map(quoted, payload))}) AS {struct_col}",
            "false AS _wanted",
        )
        for history, payload, struct_col in zip(histories, payloads, struct_cols)
    ]
    merged = union_all([df.withColumn("_wanted", F.lit(True)), *packed_histories])

    skewed_entities = F.broadcast(
        _find_skewed_entities(
            row_counts or df.select(by, F.lit(1).alias("count")), by, rows_per_lane
        )
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    # Include the input partition ID in the salt so that even identical rows spread across buckets.
    salt = F.expr(f"hash({', '.join(map(quoted, df.columns))}, spark_partition_id())")
    bucket_ids = F.when(F.col("_wanted"), F.array(F.pmod(salt, num_buckets))).otherwise(
        F.sequence(F.lit(0), num_buckets - 1)
    )
    salted = merged.join(
        skewed_entities, F.col(by).eqNullSafe(F.col("_entity")), "left"
    ).select("*", F.explode(bucket_ids).alias("_lane"))

    # History records sort first on equal dates, so same-day records match.
    window = (
        Window.partitionBy(by, "_lane")
        .orderBy(on, "_wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = salted.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in struct_cols}
    )
    return matched.filter("_wanted").selectExpr(
        *map(quoted, df.columns), *(f"{name}.*" for name in struct_cols)
    )


def _find_skewed_entities(counts: DataFrame, by: str, rows_per_lane: int) -> DataFrame:
    """Return the skewed entities and the number of salt buckets for each.

    The bucket count is capped because going far beyond the task count adds no parallelism.
    """
    max_buckets = 2 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entity_counts = counts.groupBy(F.col(by).alias("_entity")).agg(
        F.sum("count").alias("count")
    )
    entity_counts = entity_counts.filter(F.col("count") > rows_per_lane)
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_lane), F.lit(max_buckets)
    ).cast("int")
    return (
        entity_counts.orderBy(F.desc("count"))
        .limit(MAX_SKEWED_ENTITIES)
        .select("_entity", num_buckets.alias("_lanes"))
    )


def _check_column_collisions(column_lists: Sequence[Sequence[str]]) -> None:
    name_counts = Counter(name.lower() for names in column_lists for name in names)
    collisions = sorted(name for name, count in name_counts.items() if count > 1)
    if collisions:
        raise ValueError(
            f"several inputs of the as-of join have the columns: {', '.join(collisions)}"
        )
