"""SparkSession setup for local mode. The library itself accepts any session and never reconfigures it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession with partition counts and sizes tuned for ``cores`` threads."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open and list, so split even small files and avoid distributed listing jobs.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # By default, each of the many short tasks would allocate and zero a memory page of up to 64 MB.
        "spark.buffer.pageSize": "2m",
        # Reuse generated and JIT-compiled code across stages and queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing an expression's Python call site takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("lendmart")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
