"""Command line: run the full KPI refresh, one job, or one named query.

    python -m hirelens workflow --inputs DIR --output DIR [--database NAME]
    python -m hirelens job NAME --inputs DIR --output DIR
    python -m hirelens answers --tables DIR [--database NAME]
    python -m hirelens query NAME --inputs DIR [--output DIR]
    python -m hirelens list

Inputs are ``<DIR>/<table>.parquet`` or the headed CSV exports ``<DIR>/<table>.csv``; only those that a job or
query reads have to exist. Session settings are sized from the input files before anything runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import queries
from .plans import jobs
from .session import configure_for_input, pin_utc
from .sources.tables import present_inputs, read_inputs


def runnable_queries() -> dict[str, object]:
    """Every function of ``queries`` taking (spark, data_dir)."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hirelens")
    sub = parser.add_subparsers(dest="command", required=True)
    wf = sub.add_parser("workflow", help="publish, register, answer and export everything")
    wf.add_argument("--inputs", required=True)
    wf.add_argument("--output", required=True)
    wf.add_argument("--database", default="rental_kpis")
    job = sub.add_parser("job", help="run one KPI job and publish its tables below --output")
    job.add_argument("name", choices=list(jobs.JOBS))
    job.add_argument("--inputs", required=True)
    job.add_argument("--output", required=True)
    answers = sub.add_parser("answers", help="answer the top-k queries from published tables")
    answers.add_argument("--tables", required=True)
    answers.add_argument("--database", default="published_kpis")
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("--inputs", required=True)
    q.add_argument("--output", help="write the result here as Parquet instead of printing it")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(runnable_queries())))
        return 0

    spark = SparkSession.builder.appName(f"hirelens-{args.command}").getOrCreate()
    pin_utc(spark)
    if args.command == "answers":
        jobs.published_answers(spark, args.tables, args.database).show(truncate=False)
        return 0
    configure_for_input(spark, present_inputs(spark, args.inputs))
    if args.command == "workflow":
        inputs = read_inputs(spark, args.inputs)
        jobs.kpi_workflow(spark, inputs, args.output, args.database).show(truncate=False)
        return 0
    if args.command == "job":
        jobs.run_job(spark, args.name, read_inputs(spark, args.inputs, jobs.JOB_INPUTS[args.name]), args.output).show(truncate=False)
        return 0
    fn = runnable_queries().get(args.name)
    if fn is None:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    result = fn(spark, args.inputs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
