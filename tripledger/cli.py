"""Command-line entry point for ``spark-submit``.

    spark-submit tripledger/cli.py report-run --trips T --zones Z --out ROOT
    spark-submit tripledger/cli.py report-all-months --trips T --archive A --zones Z --out ROOT
    spark-submit tripledger/cli.py export --source ROOT --dest ROOT2
    spark-submit tripledger/cli.py ingest --landing L --table TABLE
    spark-submit tripledger/cli.py stream-ingest --landing L --table TABLE --checkpoint CK

The master, resources and ``spark.checkpoint.dir`` come from spark-submit.
Any failed read or write raises, so the process ends with a failure status.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from tripledger.plans import publish
from tripledger.session import apply_recommended_conf
from tripledger.sources import landing, tables
from tripledger.streaming import jobs as stream_jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripledger")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("report-run", help="publish the four reports on current deliveries")
    run.add_argument("--trips", required=True)
    run.add_argument("--zones", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--zones-format", choices=["csv", "parquet"], help="default: by file extension")
    allm = sub.add_parser("report-all-months", help="the reports over both file generations")
    allm.add_argument("--trips", required=True)
    allm.add_argument("--archive", required=True)
    allm.add_argument("--zones", required=True)
    allm.add_argument("--out", required=True)
    allm.add_argument("--zones-format", choices=["csv", "parquet"], help="default: by file extension")
    exp = sub.add_parser("export", help="copy published reports to another root")
    exp.add_argument("--source", required=True)
    exp.add_argument("--dest", required=True)
    ing = sub.add_parser("ingest", help="load a landing folder into the trip table")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--table", required=True)
    ing.add_argument(
        "--pattern", action="append",
        help="file-name pattern of one file generation; repeat for each (default: *.parquet)",
    )
    st = sub.add_parser("stream-ingest", help="keep the trip table current as files land")
    st.add_argument("--landing", required=True)
    st.add_argument("--table", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripledger {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "report-run":
        trips, _ = landing.read_landing_generations(spark, args.trips, ["*.parquet"])
        zones = tables.read_zones(spark, args.zones, args.zones_format)
        publish.report_run(trips, zones, args.out).show(truncate=False)
    elif args.command == "report-all-months":
        trips, _ = landing.read_landing_generations(spark, args.trips, ["*.parquet"])
        archive, _ = landing.read_landing_generations(spark, args.archive, ["*.parquet"])
        zones = tables.read_zones(spark, args.zones, args.zones_format)
        publish.report_all_months(trips, archive, zones, args.out).show(truncate=False)
    elif args.command == "export":
        publish.export_results(spark, args.source, args.dest).show(truncate=False)
    elif args.command == "ingest":
        landed, delivered = landing.read_landing_generations(
            spark, args.landing, args.pattern or ["*.parquet"]
        )
        landing.ingest_landing_files(spark, landed, args.table, delivered=delivered)
    elif args.command == "stream-ingest":
        stream = stream_jobs.trip_stream(spark, args.landing)
        query = stream_jobs.stream_ingest_landing(
            spark, stream, args.table, args.checkpoint, available_now=not args.continuous
        )
        if args.continuous:
            query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
