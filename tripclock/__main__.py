"""Command line: run a batch, keep counts current, or answer the two requests.

    python -m tripclock batch --landing PATH --results PATH [--mode append|overwrite|replace_run] [--run-id N]
    python -m tripclock refresh --landing PATH --results PATH --checkpoint PATH [--once] [--latest-only]
    python -m tripclock results --results PATH
    python -m tripclock hour --results PATH --hour H

The Spark session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (``spark-submit`` or
``spark-defaults.conf``). JSON documents are printed one per line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tripclock.errors import EmptyInputError, InvalidHourError, NotFoundError
from tripclock.plans.batch import run_hourly_batch
from tripclock.plans.serve import serve_all_results, serve_hour_lookup
from tripclock.sources.results import WRITE_MODES, read_results
from tripclock.streaming.refresh import landing_trip_stream, start_hourly_refresh


def parser() -> argparse.ArgumentParser:
    """The argument parser of the four commands."""
    root = argparse.ArgumentParser(prog="tripclock", description=__doc__.splitlines()[0])
    commands = root.add_subparsers(dest="command", required=True)

    batch = commands.add_parser("batch", help="count trips per pickup hour once and store a run")
    batch.add_argument("--landing", required=True, help="folder of landing CSV files")
    batch.add_argument("--results", required=True, help="result table")
    batch.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    batch.add_argument("--run-id", type=int, default=None)

    refresh = commands.add_parser("refresh", help="keep the hourly counts current as files land")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--results", required=True)
    refresh.add_argument("--checkpoint", required=True)
    refresh.add_argument("--every", default="10 seconds", help="refresh interval")
    refresh.add_argument("--once", action="store_true", help="consume what has landed, then stop")
    refresh.add_argument("--latest-only", action="store_true", help="keep only the newest run")

    results = commands.add_parser("results", help="print every stored count as a JSON document")
    results.add_argument("--results", required=True)

    hour = commands.add_parser("hour", help="print the newest stored count of one hour")
    hour.add_argument("--results", required=True)
    hour.add_argument("--hour", type=int, required=True)
    return root


def run(args: argparse.Namespace, spark: SparkSession) -> int:
    """Run one command; returns the process exit status."""
    try:
        if args.command == "batch":
            report = run_hourly_batch(spark, args.landing, args.results, args.mode, args.run_id)
            print(json.dumps(report.__dict__))
        elif args.command == "refresh":
            trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
            query = start_hourly_refresh(
                landing_trip_stream(spark, args.landing), args.results, args.checkpoint, trigger,
                keep_history=not args.latest_only,
            )
            query.awaitTermination()
        elif args.command == "results":
            for row in serve_all_results(read_results(spark, args.results)).toLocalIterator():
                print(row.document)
        else:
            for row in serve_hour_lookup(read_results(spark, args.results), args.hour).collect():
                print(row.document)
    except (EmptyInputError, InvalidHourError) as err:
        print(json.dumps({"error": str(err)}), file=sys.stderr)
        return 2
    except NotFoundError as err:
        print(json.dumps({"error": str(err)}), file=sys.stderr)
        return 3
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv``, run the command in the session Spark provides, return the exit status."""
    args = parser().parse_args(argv)
    return run(args, SparkSession.builder.appName(f"tripclock-{args.command}").getOrCreate())


if __name__ == "__main__":
    sys.exit(main())
