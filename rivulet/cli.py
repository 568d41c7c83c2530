"""Command line: list the batch jobs, or run one over a folder of tables and write its result.

    python -m rivulet list
    python -m rivulet run clickstream.ad_clicks_by_province /data/tables /data/out/clicks

Under ``spark-submit`` the session comes from the submit options; run directly, a local
session is built.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rivulet.plans import clickstream, feeds, payments, reports, sensors

MODULES = {"clickstream": clickstream, "feeds": feeds, "payments": payments, "reports": reports, "sensors": sensors}


def jobs() -> dict[str, object]:
    """Every documented function of the plan modules taking ``(spark, folder)`` and nothing
    else that is required."""
    found = {}
    for mod_name, mod in MODULES.items():
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__ or not fn.__doc__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                found[f"{mod_name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the tables as <name>.parquet")
    run.add_argument("out", help="where to write the result")
    run.add_argument("--mode", default="errorifexists", help="save mode of the result")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job}; see `python -m rivulet list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"rivulet {args.job}").getOrCreate()
    table[args.job](spark, args.folder).write.mode(args.mode).parquet(args.out)
    return 0
