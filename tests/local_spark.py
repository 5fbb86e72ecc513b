"""Local Spark session settings for small tables, where per-job overhead dominates runtime."""

import os
import subprocess
import sys
from pathlib import Path

SMALL_DATA_SETTINGS = {
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.rdd.compress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def run_with_default_spark_config(folder: Path, *args: str) -> None:
    """Run Python in a subprocess with the default Spark config, except that the UI is disabled."""
    (folder / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    env_overrides = {
        "SPARK_CONF_DIR": str(folder),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, *args]
    env = os.environ | env_overrides
    result = subprocess.run(
        command, cwd=folder, env=env, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
