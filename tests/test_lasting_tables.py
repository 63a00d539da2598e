"""Loaded tables outlast their session, and builds over files leave both files and loaded tables alone."""

import os
import subprocess
import sys


from tests.conftest import scale_dir

#: Runs jobs in a session of their own, with a catalog in memory and the given warehouse folder.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
from medstrata.plans import build_jobs
warehouse, folder, *jobs = sys.argv[1:]
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", warehouse).config(
    "spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", warehouse + "-shared").getOrCreate()
spark.sparkContext.setCheckpointDir(warehouse + "-shared")
for job in jobs:
    rows = getattr(build_jobs, job)(spark, folder)
    print("ROWS", job, rows.count(), spark.table("raw.raw_visits").count() if spark.catalog.tableExists("raw.raw_visits") else -1)
"""


def run(warehouse, *jobs):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(warehouse), scale_dir("sf0.001"), *jobs], cwd=root, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    return [tuple(line.split()[1:]) for line in done.stdout.splitlines() if line.startswith("ROWS")]


def files_below(folder):
    return {(path, name, os.path.getsize(os.path.join(path, name))) for path, _, names in os.walk(folder) for name in names}


def test_later_sessions_find_loaded_tables(tmp_path):
    before = files_below(scale_dir("sf0.001"))
    loaded = run(tmp_path / "warehouse", "raw_load_reset_job", "checked_refresh_job", "rebuild_job")
    visits = int(loaded[0][2])
    assert visits > 0 and [int(r[2]) for r in loaded] == [visits] * 3  # a refresh over files keeps them
    later = run(tmp_path / "warehouse", "rebuild_job", "append_job", "update_job")
    assert int(later[0][2]) == visits and int(later[1][2]) == 2 * visits
    assert int(later[2][2]) == 3 * visits  # an update knows only batches applied by updates
    assert files_below(scale_dir("sf0.001")) == before


def test_update_after_a_reset_loads_all_rows_again(tmp_path):
    rows = run(tmp_path / "warehouse", "raw_table_reset_job", "update_job", "update_job", "raw_table_reset_job", "update_job")
    counts = [int(r[2]) for r in rows]
    assert counts[0] == counts[3] == 0
    assert counts[1] == counts[2] == counts[4] > 0
