"""Run any taxilens job by name over a folder of tables.

    python -m taxilens list
    python -m taxilens run hourly_counts --tables s3://bucket/tables --output s3://bucket/out/hourly

    python -m taxilens stream hourly_counts --feed s3://bucket/feed --output s3://bucket/live \\
        --checkpoint s3://bucket/ck/hourly --trigger "1 minute"

Batch jobs and streaming jobs (run over the feed table until it is consumed)
are available under the names of their ``run_*`` functions. The result is
written as Parquet to ``--output``, which must not exist yet, or printed in full.

``stream`` keeps a streaming job running until it is stopped, and goes on from its
checkpoint when started again.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from taxilens.plans import jobs
from taxilens.plans.menu import print_rows
from taxilens.sources.feed import read_feed_stream
from taxilens.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name to its runner taking (spark, tables folder)."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def available_streams() -> dict:
    """Streaming job name to its starter taking (lines, output, checkpoint, trigger)."""
    found = {}
    for name, fn in inspect.getmembers(stream_jobs, inspect.isfunction):
        if name.startswith("start_") and list(inspect.signature(fn).parameters)[:3] == ["lines", "output", "checkpoint"]:
            found[name[len("start_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taxilens", description="Run a taxilens job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding taxi_trips, trip_feed, lookup_requests, documents")
    run.add_argument("--output", help="new folder for the result as Parquet; printed when left out")
    stream = sub.add_parser("stream", help="keep a streaming job running")
    stream.add_argument("job", choices=sorted(available_streams()))
    stream.add_argument("--feed", required=True, help="folder that feed files arrive in")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", help="time between triggers, such as '1 minute'; without it, take what is there and end")
    stream.add_argument("--files-per-trigger", type=int, default=stream_jobs.FILES_PER_TRIGGER)
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.command == "stream":
        spark = SparkSession.builder.appName(f"taxilens-{args.job}").getOrCreate()
        lines = read_feed_stream(spark, args.feed, args.files_per_trigger)
        stream_jobs.await_completion(available_streams()[args.job](lines, args.output, args.checkpoint, trigger=args.trigger))
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'taxilens list'")
    spark = SparkSession.builder.appName(f"taxilens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print_rows(result)


if __name__ == "__main__":
    main()
