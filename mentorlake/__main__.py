"""Command line: run one warehouse stage, or the whole refresh, on a Spark cluster.

    python -m mentorlake ingest    --input IN --output OUT
    python -m mentorlake transform --output OUT
    python -m mentorlake validate  --output OUT      # exit status 1 when the gate fails
    python -m mentorlake test      --output OUT      # every table test; exit status 1 when one fails
    python -m mentorlake analyze   --output OUT
    python -m mentorlake run       --input IN --output OUT
    python -m mentorlake incremental --input IN --output OUT [--max-runs N]
    python -m mentorlake stream --job JOB --landing LAND --output OUT [--input IN]

IN is a folder with booking_events, user_export and mentor_tiers as Parquet; `ingest` and
`run` also take --users-csv, --events-json and --mentors-csv together in its place. OUT is the
warehouse folder (one Parquet folder per table, replaced whole on every run).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from mentorlake.operators import table_tests
from mentorlake.operators.quality import FAIL
from mentorlake.plans import warehouse
from mentorlake.session import use_utc
from mentorlake.sources.files import InputFiles
from mentorlake.sources.store import TableStore

log = logging.getLogger("mentorlake")


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("mentorlake").config("spark.ui.enabled", "false").getOrCreate()
    use_utc(spark)
    return spark


def _stream(spark: SparkSession, args) -> None:
    """Advance one streaming job over everything landed so far (resumes from its checkpoint)."""
    from mentorlake.plans.model import Model
    from mentorlake.streaming import jobs

    paths = jobs.StreamPaths(args.output)
    if args.job == "booking_facts":
        jobs.run_booking_facts(spark, args.landing, paths)
    elif args.job == "hourly_counts":
        jobs.run_hourly_counts(spark, args.landing, paths)
    elif args.job == "orphan_monitor":
        jobs.run_orphan_monitor(spark, args.landing, paths, Model(spark, args.input).dim_users).show(truncate=False)
    elif args.job == "sessions":
        jobs.run_sessions(spark, args.landing, paths)
    else:
        jobs.run_sessions(spark, args.landing, paths, mentors=Model(spark, args.input).dim_mentors)
        jobs.stored_rebooking(spark, paths).show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mentorlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stage", choices=["ingest", "transform", "validate", "test", "analyze", "run", "incremental", "stream"])
    parser.add_argument(
        "--job",
        choices=["booking_facts", "hourly_counts", "orphan_monitor", "sessions", "rebooking"],
        help="stream: which streaming job to advance over the landing folder",
    )
    parser.add_argument("--landing", help="stream: folder where event files land")
    parser.add_argument("--input", help="folder of raw input tables")
    parser.add_argument("--users-csv", help="ingest, run: headed CSV file of users")
    parser.add_argument("--events-json", help="ingest, run: JSON file or folder of booking events")
    parser.add_argument("--mentors-csv", help="ingest, run: headed CSV file of the mentor sheet")
    parser.add_argument("--output", required=True, help="warehouse folder")
    parser.add_argument("--max-runs", type=int, default=None, help="incremental: stop after this many runs")
    parser.add_argument("--days", type=int, default=1, help="incremental: days of arrivals in one run")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    files = [args.users_csv, args.events_json, args.mentors_csv]
    from_files = args.stage in ("ingest", "run") and all(files)
    if any(files) and (not from_files or args.input):
        parser.error("ingest and run take either --input or all three input files")
    if args.stage in ("ingest", "run", "incremental") and not (args.input or from_files):
        parser.error(f"{args.stage} needs --input")
    if args.stage == "stream" and not (args.job and args.landing):
        parser.error("stream needs --job and --landing")
    if args.stage == "stream" and args.job in ("orphan_monitor", "rebooking") and not args.input:
        parser.error(f"stream --job {args.job} needs --input for the dimension tables")
    spark = _session()
    store = TableStore(spark, args.output)
    source = InputFiles(spark, *files) if from_files else args.input
    failed = False
    if args.stage == "ingest":
        warehouse.ingest(spark, source, store)
    elif args.stage == "transform":
        warehouse.transform(store)
    elif args.stage == "validate":
        failed = any(r["status"] == FAIL for r in warehouse.validate(store))
    elif args.stage == "test":
        results = table_tests.run_tests({name: store.read(name) for name in table_tests.COLUMNS}).collect()
        for r in results:
            log.log(logging.INFO if r["failures"] == 0 else logging.WARNING, "%s.%s %s: %s (%d rows)", *r[:3], r["status"], r["failures"])
        failed = any(r["status"] == FAIL for r in results)
    elif args.stage == "incremental":
        from mentorlake.plans.incremental import refresh_incrementally

        refresh_incrementally(spark, args.input, args.output, stop_after=args.max_runs, days=args.days)
    elif args.stage == "stream":
        _stream(spark, args)
    elif args.stage == "analyze":
        warehouse.analyze(store).show(truncate=False)
    else:
        report, analysis = warehouse.run(spark, source, args.output)
        analysis.show(truncate=False)
        failed = any(r["status"] == FAIL for r in report)
    if failed:
        log.error("too many bookings belong to users that the export lacks")
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
