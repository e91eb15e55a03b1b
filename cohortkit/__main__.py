"""Command line: run a job, or the prevalence report from survey exports.

    python -m cohortkit list
    python -m cohortkit run <job> <data_dir> [--output PATH] [--format parquet|csv|json] [--show N]
    python -m cohortkit report --interviews PATH --responses PATH
        [--interviews-format csv] [--responses-format json] [--output PATH] [--show N]

Without ``--output`` the result is shown (first N rows); with it the result is
written there, replacing what was there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortkit.plans.catalog import JOB_NAMES, job
from cohortkit.session import RECOMMENDED_CONF
from cohortkit.sources.schemas import INTERVIEW_SCHEMA, RESPONSE_SCHEMA
from cohortkit.sources.sinks import write_table


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("cohortkit")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _read(spark: SparkSession, path: str, fmt: str, schema):
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def _emit(df, output: str | None, fmt: str, show: int) -> None:
    if output:
        write_table(df, output, fmt=fmt)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of delivered tables")
    run.add_argument("job", choices=JOB_NAMES)
    run.add_argument("data_dir")
    report = sub.add_parser("report", help="prevalence report from survey exports")
    report.add_argument("--interviews", required=True)
    report.add_argument("--responses", required=True)
    report.add_argument("--interviews-format", default="csv")
    report.add_argument("--responses-format", default="json")
    for p in (run, report):
        p.add_argument("--output")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
        p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(JOB_NAMES))
        return 0
    existing = SparkSession.getActiveSession()
    spark = _session()
    try:
        if args.command == "run":
            result = job(args.job)(spark, args.data_dir)
        else:
            from cohortkit.plans.surveys import prevalence_report_of

            interviews = _read(spark, args.interviews, args.interviews_format, INTERVIEW_SCHEMA)
            responses = _read(spark, args.responses, args.responses_format, RESPONSE_SCHEMA)
            result = prevalence_report_of(responses, interviews)
        _emit(result, args.output, args.format, args.show)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
