"""Run one job over a folder of tables and write its result.

    spark-submit -m gravida JOB INPUT_FOLDER OUTPUT_FOLDER [--format parquet|csv|json]
    python -m gravida overdue_appointments /data/registry /data/out/overdue

Jobs are the functions of ``gravida.plans``; ``python -m gravida --list`` names them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .config import drop_stages
from .plans import cohort, model, registry, reports, streams, sync

_MODULES = [cohort, model, registry, reports, streams, sync]


def jobs() -> dict:
    """Every job of the plans modules, by name: functions taking (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="gravida", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting date")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="time stamped on new rows")
    parser.add_argument("--target", help="registry that a job changes and later jobs read")
    parser.add_argument("--retrain", action="store_true", default=None, help="train the risk model again")
    parser.add_argument("--list", action="store_true", help="name the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.input and args.output):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")
    if spark is None:
        from .config import build_session
        spark = build_session(app_name=f"gravida-{args.job}")
    given = {k: v for k in ("as_of", "now", "target", "retrain") if (v := getattr(args, k)) is not None}
    if unknown := set(given) - set(inspect.signature(available[args.job]).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    result = available[args.job](spark, args.input, **given)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        from .sources.csv import export_csv
        export_csv(result, args.output)
    else:
        getattr(writer, args.format)(args.output)
    drop_stages(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
