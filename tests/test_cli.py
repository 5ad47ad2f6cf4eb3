"""The spark-submit entry point, run as a separate process."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tripledger.sources.tables import conform_trips

CLI = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tripledger", "cli.py")


def _run(*args, checkpoint):
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS=f"--master local[2] --conf spark.ui.enabled=false "
               f"--conf spark.checkpoint.dir={checkpoint} pyspark-shell")
    return subprocess.run([sys.executable, CLI, *args], env=env, capture_output=True, text=True, timeout=600)


def test_report_run_writes_eight_outputs(small_dir, scratch):
    out = os.path.join(scratch, "out")
    done = _run("report-run", "--trips", f"{small_dir}/trips.parquet", "--zones", f"{small_dir}/zones.parquet",
                "--out", out, checkpoint=scratch + "/ck")
    assert done.returncode == 0, done.stderr[-2000:]
    assert len([d for d in os.listdir(out) if d.endswith(("_parquet", "_csv"))]) == 8


def test_failed_read_ends_with_failure_status(scratch):
    done = _run("report-run", "--trips", scratch + "/missing", "--zones", scratch + "/missing.csv",
                "--out", scratch + "/out", checkpoint=scratch + "/ck")
    assert done.returncode != 0
    assert not os.path.exists(scratch + "/out")


def test_ingest_command_loads_two_generations(spark, scratch):
    import glob
    import shutil

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # made-up trips with all columns of a monthly file
    for name, trip, stored in (
        ("trips_2025-01_000.parquet", (1, 2), "bigint"),
        ("trips_legacy_2023-01_000.parquet", (7, 3), "double"),
    ):
        df = conform_trips(spark.createDataFrame([trip], "trip_id bigint, passenger_count bigint"))
        df = df.drop("source_file", "loaded_at").withColumn("passenger_count", F.col("passenger_count").cast(stored))
        tmp = os.path.join(scratch, "tmp-" + name)
        df.coalesce(1).write.parquet(tmp)
        shutil.copy(glob.glob(tmp + "/part-*.parquet")[0], os.path.join(landing, name))
    table = os.path.join(scratch, "table")
    done = _run("ingest", "--landing", landing, "--table", table,
                "--pattern", "trips_2*.parquet", "--pattern", "trips_legacy_*.parquet",
                checkpoint=scratch + "/ck")
    assert done.returncode == 0, done.stderr[-2000:]
    rows = sorted((r.trip_id, r.passenger_count) for r in spark.read.parquet(table).collect())
    assert rows == [(1, 2), (7, 3)]
