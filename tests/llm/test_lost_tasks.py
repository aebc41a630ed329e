"""Test that results are unchanged when a task fails just after writing a file and is retried."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from lendmart.llm import queries
from tests.support import assert_same_table

QUERIES = (queries.lm_scores, queries.warc_round_trip)

# Local mode only retries tasks if the master URL sets maxFailures, so this needs a separate driver process.
FAULT_INJECTION_DRIVER_SCRIPT = """
import sys
from lendmart.llm import queries
from lendmart.session import local_session

data_dir, folder, *names = sys.argv[1:]
settings = {"spark.master": "local[4, 2]", "spark.checkpoint.dir": folder, "spark.python.daemon.module": "losses"}
spark = local_session(4, settings)
for name in names:
    getattr(queries, name)(spark, data_dir).write.parquet(f"{folder}/{name}")
"""

FAULT_INJECTION_DAEMON_SCRIPT = """
from pyarrow import fs
from pyspark import TaskContext, daemon


class LosingFileSystem(fs.LocalFileSystem):
    def move(self, source, target):
        super().move(source, target)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")


fs.LocalFileSystem = LosingFileSystem
daemon.manager()
"""


def test_files_from_failed_attempts_do_not_affect_results(
    spark, data_dir, tmp_path, monkeypatch
):
    (tmp_path / "losses.py").write_text(FAULT_INJECTION_DAEMON_SCRIPT)
    monkeypatch.setenv(
        "PYTHONPATH", f"{tmp_path}:{Path(queries.__file__).parents[2]}", prepend=":"
    )
    command = [
        sys.executable,
        "-c",
        FAULT_INJECTION_DRIVER_SCRIPT,
        data_dir,
        tmp_path,
        *(query.__name__ for query in QUERIES),
    ]
    result = subprocess.run(command, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-3000:]
    assert result.stderr.count("ConnectionError: lost on purpose") >= 3
    for query in QUERIES:
        assert_same_table(
            pq.read_table(tmp_path / query.__name__), query(spark, data_dir).toArrow()
        )
