"""Run one job over a dataset folder and store its result.

    spark-submit --py-files commitscope.zip -m commitscope JOB DATASET OUT [--format parquet|csv]
    python -m commitscope JOB DATASET OUT
    python -m commitscope sql DATASET OUT --statement "SELECT lang, count(*) FROM langs GROUP BY lang"

``DATASET`` is a folder of input tables (``commit_lines.parquet`` ...).  The
job's result is written to ``OUT`` (Parquet by default, CSV with a header on
request); ``OUT`` must not exist.  ``python -m commitscope --list`` prints the
jobs with their descriptions.  ``sql`` runs a statement over the input tables as views.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from commitscope.plans import activity, cohorts, insights, reports, tables
from commitscope.sinks.files import CSV_KEEP_BLANKS
from commitscope.sources.tables import register_views

SQL_JOB = "sql"

MODULES = (reports, activity, tables, cohorts, insights)


def jobs() -> dict:
    """Every job of the plans modules taking ``(spark, root)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty
                for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def describe(fn) -> str:
    return (inspect.getdoc(fn) or "").split("\n")[0]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="commitscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("dataset", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--statement", help="the query of the sql job")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {describe(available[name])}")
        return 0
    if args.job not in (*available, SQL_JOB) or not args.dataset or not args.out:
        parser.error("give a job from --list, a dataset folder and an output path")
    if (args.job == SQL_JOB) != bool(args.statement):
        parser.error("the sql job, and no other, takes a --statement")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"commitscope {args.job}").getOrCreate()
    if args.job == SQL_JOB:
        register_views(spark, args.dataset)
        result = spark.sql(args.statement)
    else:
        result = available[args.job](spark, args.dataset)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.options(**CSV_KEEP_BLANKS).option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
