"""Random forest challenger to the baseline: non-linear, uses categorical features and retains loans with nulls."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.model.examples import SEED
from lendmart.model.logistic import LabelCounts
from lendmart.operators.profiling import value_counts
from lendmart.sources import files
from lendmart.sources.feeds import LOAN_KEY

# Minimum share of examples for a category to be one-hot encoded. This bounds the number of indicators.
MIN_CATEGORY_SHARE = 0.01

# Missing numeric values are imputed with a sentinel far below any real value, so a tree can split them off.
_MISSING_SENTINEL = "-1e30D"

_ROWS_PER_TASK = 4000
_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Challenger:
    """A random forest and its feature order: numeric features, then one indicator per listed category."""

    numbers: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    forest: RandomForestClassificationModel | None = None

    def vector(self) -> Column:
        """Build the feature vector. Null, rare and unseen categories are encoded as all zeros."""
        numeric_features = (
            F.expr(
                f"coalesce(nanvl(double({quoted(name)}), NULL), {_MISSING_SENTINEL})"
            )
            for name in self.numbers
        )
        indicators = (
            F.col(quoted(name)).eqNullSafe(value).cast("double")
            for name, values in self.categories.items()
            for value in values
        )
        return array_to_vector(F.array(*numeric_features, *indicators))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of default, which is null only if no forest was fitted."""
        if self.forest is None:
            return df.withColumn("probability", F.lit(None).cast("double"))
        encoded = df.drop("probability").select(
            F.struct("*").alias("row"), self.vector().alias("features")
        )
        return self.forest.transform(encoded).select(
            "row.*", vector_to_array("probability")[1].alias("probability")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The encoding is written last, so a partial save cannot be loaded."""
        if self.forest is not None:
            self.forest.save(files.join(folder, "forest"))
        encoding = {"numbers": self.numbers, "categories": self.categories}
        files.write_bytes(
            spark, json.dumps(encoding).encode(), files.join(folder, "encoding.json")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Challenger":
        encoding = json.loads(
            files.read_text(spark, files.join(folder, "encoding.json"))
        )
        path = files.join(folder, "forest")
        return cls(
            **encoding,
            forest=(
                RandomForestClassificationModel.load(path)
                if files.exists(spark, path)
                else None
            ),
        )


def training_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of training tasks, exceeding the core count only to limit memory per task.

    Extra tasks are costly because each sends a histogram per tree node, regardless of its row count.
    """
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK)
    )
    return min(math.ceil(row_count / _ROWS_PER_TASK), target_tasks, max_tasks)


def train(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    trees: int = 80,
    max_depth: int = 8,
) -> Challenger:
    """Fit the encoding and the forest on ``examples`` only. The result is independent of row order and partitioning."""
    counts = LabelCounts(
        *examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    )
    frequent = (
        value_counts(examples, categorical_cols)
        .filter(F.col("row_count") >= MIN_CATEGORY_SHARE * counts.rows)
        .collect()
    )
    categories = {
        name: sorted(row.category for row in frequent if row.column_name == name)
        for name in categorical_cols
    }
    model = Challenger(list(numeric_cols), categories)
    if not counts.has_both_labels:
        return model
    # Bootstrap sampling depends on row position, so partition and sort by loan key to make it deterministic.
    train_df = examples.repartition(
        training_task_count(examples.sparkSession, counts.rows), *LOAN_KEY
    ).sortWithinPartitions(*LOAN_KEY)
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=25,
        featureSubsetStrategy="onethird",
        seed=SEED,
    )
    return replace(
        model,
        forest=estimator.fit(
            train_df.select("label", model.vector().alias("features"))
        ),
    )
