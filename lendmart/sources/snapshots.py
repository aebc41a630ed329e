"""Tables partitioned by snapshot date, so each date can be read and overwritten independently."""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.dates import as_date
from lendmart.functions.names import quoted
from lendmart.operators.columns import (
    prefix_conflicting_columns,
    select_columns,
    string_columns,
)
from lendmart.operators.rows import filter_by_dates
from lendmart.runtime import run_concurrently, create_small_df
from lendmart.sources import csv, files


class MissingInputError(FileNotFoundError):
    """Raised when a table or date partition was never written or has been lost, as opposed to being empty."""


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by ``snapshot_date``. Omitting ``dates`` selects all dates.

    String columns that are not in ``schema`` are also stored. These extra columns are tracked in first-seen
    order, and read as null from partitions written without them.

    CSV extracts are shared as standalone files, so they also keep the date as a data column, and their
    partition directories are named ``extract_date=...`` instead.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: Literal["parquet", "csv"] = "parquet"

    @property
    def _partition_column(self) -> str:
        return "extract_date" if self.file_format == "csv" else "snapshot_date"

    def folder(self, day: date | str) -> str:
        return files.join(self.path, f"{self._partition_column}={day}")

    def dates(self) -> set[date]:
        """Return the dates that have a partition directory."""
        paths = files.glob(self.spark, self.folder("*"))
        return {date.fromisoformat(path.rpartition("=")[2]) for path in paths}

    def require(self, dates: Collection[date | str] = ()) -> set[date]:
        """Return all stored dates, raising MissingInputError if the table or any of ``dates`` is missing."""
        stored_dates = self.dates()
        if missing_dates := sorted(set(map(as_date, dates)) - stored_dates):
            raise MissingInputError(
                f"not stored: {', '.join(map(self.folder, missing_dates))}"
            )
        if not stored_dates and self._further_columns() is None:
            raise MissingInputError(f"not stored: {self.path}")
        return stored_dates

    def read(self, dates: Collection[date | str] | None = None) -> DataFrame:
        """Read the existing partitions for ``dates``, without listing the files in other partitions."""
        if dates is not None and self._is_streamed():
            return filter_by_dates(self.read(), dates)
        if dates is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                self.folder(day)
                for day in sorted(self.dates().intersection(map(as_date, dates)))
            ]
        extra_columns = self._further_columns() or []
        schema = self._schema_with(extra_columns)
        if not paths:
            return create_small_df(self.spark, [], schema)
        # Older extracts have only a prefix of the extra columns, so match columns by position.
        positional_options = {"enforceSchema": bool(extra_columns)}
        options = (
            csv.read_options(multiline=True) | positional_options
            if self.file_format == "csv"
            else {}
        )
        df = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .load(paths, basePath=self.path, **options)
        )
        return select_columns(df, StructType.fromDDL(schema).names)

    def replace(
        self,
        df: DataFrame,
        dates: Collection[date | str] | None = None,
        rebalance: bool = True,
    ) -> int:
        """Overwrite the partitions for ``dates`` from ``df`` in one pass, and return the number of rows written.

        Requested dates with no rows in ``df`` are truncated, and other partitions are untouched. Old rows are
        removed only after the new ones are fully written. Rebalancing coalesces a small partition into one file
        and splits a large one across tasks; input read directly from another table's date partitions can skip
        that shuffle.
        """
        if self._is_streamed():
            raise ValueError(
                f"{self.path} belongs to a streaming job, whose log would not list the new files"
            )
        output_df = self._in_stored_layout(filter_by_dates(df, dates))
        stored_dates = self.dates()
        empty_df = create_small_df(self.spark, [], output_df.schema.toDDL()).drop(
            self._partition_column
        )
        output_df = output_df.withColumn(
            self._partition_column, F.col("snapshot_date").try_cast("date")
        )
        if rebalance:
            output_df = output_df.hint("rebalance", self._partition_column)
        metrics = Observation()
        observed_df = output_df.observe(
            metrics,
            F.count("*").alias("rows"),
            F.collect_set(self._partition_column).alias("dates"),
        )
        self._writer(observed_df).partitionBy(self._partition_column).save(
            self.path, partitionOverwriteMode="dynamic"
        )
        # Dynamic partition overwrite skips dates with no new rows, which would leave stale data in them.
        empty_dates = (
            stored_dates if dates is None else set(map(as_date, dates))
        ).difference(metrics.get["dates"])
        run_concurrently(
            self.spark,
            [
                partial(self._write_empty, empty_df, day, day in stored_dates)
                for day in empty_dates
            ],
        )
        return metrics.get["rows"]

    def _is_streamed(self) -> bool:
        """Return whether a streaming file sink owns the table. If so, only its log identifies committed files."""
        return files.exists(self.spark, files.join(self.path, "_spark_metadata"))

    def _further_columns(self) -> list[str] | None:
        """Return the extra columns that are not in ``schema``, or None if the table was never written."""
        manifest_path = files.last_glob_match(
            self.spark, files.join(self.path, "_columns", "*.json")
        )
        return manifest_path and json.loads(files.read_text(self.spark, manifest_path))

    def _schema_with(self, extra_columns: Collection[str]) -> str:
        return ", ".join(
            [self.schema, *(f"{quoted(name)} string" for name in extra_columns)]
        )

    def _in_stored_layout(self, df: DataFrame) -> DataFrame:
        """Add any new string columns in ``df`` to the column manifest, then align ``df`` to the table's columns."""
        declared = StructType.fromDDL(self.schema).names
        registered = self._further_columns()
        df = prefix_conflicting_columns(
            df, {self._partition_column}.difference(declared), "source"
        )
        extra = [
            name
            for name in dict.fromkeys([*(registered or ()), *string_columns(df)])
            if name not in declared
        ]
        if extra != registered:
            folder = files.join(self.path, "_columns")
            temp_path, manifest_path = (
                files.join(folder, name)
                for name in (uuid.uuid4().hex, f"{len(extra):06d}.json")
            )
            files.write_text_atomic(
                self.spark, json.dumps(extra), temp_path, manifest_path
            )
        missing_columns = {
            name: F.lit(None).cast("string") for name in extra if name not in df.columns
        }
        return select_columns(df.withColumns(missing_columns), (*declared, *extra))

    def _write_empty(
        self, empty_df: DataFrame, day: date, partition_exists: bool
    ) -> None:
        """Write an empty partition.

        A CSV extract gets a header-only file. A new Parquet partition needs only a success marker, not a Spark job.
        """
        if partition_exists or self.file_format == "csv":
            self._writer(empty_df).save(self.folder(day))
        else:
            files.write_bytes(self.spark, b"", files.join(self.folder(day), "_SUCCESS"))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = csv.WRITE_OPTIONS if self.file_format == "csv" else {}
        return df.write.format(self.file_format).options(**options).mode("overwrite")
