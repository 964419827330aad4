"""Run one job from the command line or spark-submit.

    python -m eventframes JOB DATA_DIR [--output PATH] [--show N]

JOB is the name of a job function in ``eventframes.jobs`` (for example
``json_ingest_stream`` or ``delivery_report``); DATA_DIR holds the input
tables.  With ``--output`` the result is written there as Parquet;
otherwise ``--show`` rows are printed.

    python -m eventframes follow SOURCE --output PATH --checkpoint PATH [--trigger TIME]

follows both topics until stopped.  SOURCE is a stored log, or ``kafka`` with
the source's options given as ``--option kafka.bootstrap.servers=HOST:PORT``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventframes.jobs import activity_jobs, codec_jobs, ingest_jobs, log_jobs, model_jobs, reading_jobs, repair_jobs, stream_jobs
from eventframes.plans.follow import follow_topics
from eventframes.sources.topics import TopicSource

JOB_MODULES = (ingest_jobs, codec_jobs, log_jobs, reading_jobs, stream_jobs, model_jobs, repair_jobs, activity_jobs)


def jobs() -> dict:
    """Public job functions by name: those taking ``(spark, data_dir)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def topic_source(spark: SparkSession, source: str, options: list[str]) -> TopicSource:
    """The topics that a command line names."""
    if source == "kafka":
        return TopicSource(kafka=dict(option.split("=", 1) for option in options))
    return TopicSource.stored(spark, source)


def follow(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventframes follow")
    parser.add_argument("source", help="path of a stored log, or 'kafka'")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the Kafka source")
    parser.add_argument("--output", required=True, help="folder that readings are appended to")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the progress")
    parser.add_argument("--trigger", default="10 seconds", help="time between batches, or availableNow")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("eventframes follow").getOrCreate()
    follow_topics(spark, topic_source(spark, args.source, args.option), args.output, args.checkpoint, args.trigger).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["follow"]:
        return follow(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m eventframes", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to show the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; known jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"eventframes {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
