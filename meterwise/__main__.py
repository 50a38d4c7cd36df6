"""Command-line runner: ``python -m meterwise list`` or ``python -m meterwise run JOB FOLDER``.

``run`` reads the warehouse FOLDER (one ``<table>.parquet`` per table), runs
the job with the standard parameters of ``meterwise.plans.params`` and either
shows the first rows or writes all of them to ``--output`` (a new folder) in
``--format`` parquet, json or csv.
"""

from __future__ import annotations

import argparse
import importlib

from meterwise.session import build_session

PLAN_MODULES = ["directory", "receivables", "reports", "revenue", "collections", "usage",
                "audit", "readings", "identity", "risk", "forecast", "anomalies", "loading",
                "ingest", "settlement", "allocation", "edits", "meter_history", "billing"]


def jobs() -> dict:
    """Job name -> function of (spark, folder), from the ``*_job`` functions of the plans."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"meterwise.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a warehouse folder")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output", help="write all rows to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in registry:
            print(name)
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "json":
            writer = writer.option("ignoreNullFields", "false")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
