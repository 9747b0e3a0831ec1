"""Command line: list the jobs, or run one over a data folder.

    python -m isotherm list
    python -m isotherm run station_daily_extremes /data/weather --out /out/daily
    python -m isotherm run yearly_max_temperature /data/weather --show 20
"""

from __future__ import annotations

import argparse
import sys

from isotherm.plans.catalog import describe, jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="isotherm")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed <table>.parquet tables")
    run.add_argument("--out", help="write the result as Parquet here (overwrites)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master when no session exists (e.g. local[*])")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(f"{name}\t{describe(name)}")
        return 0

    if args.job not in jobs():
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    if args.master:
        from isotherm.session import build_session
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
