"""Command line: run one job over a folder of raw tables.

    python -m meterwise list
    python -m meterwise import-csv /data/delivery /data/energy
    python -m meterwise run daily_mean /data/energy --out /data/out/daily_mean --show 20
"""

from __future__ import annotations

import argparse
import sys

from meterwise.catalog import JOBS
from meterwise.schemas import RAW_SCHEMAS
from meterwise.session import build_session
from meterwise.sources.tables import import_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder with one Parquet file per raw table")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    load = sub.add_parser("import-csv", help="turn folders of CSV files into the tables that jobs read")
    load.add_argument("csv_dir", help="folder with one folder of CSV files per raw table")
    load.add_argument("data_dir", help="folder for the Parquet tables")
    load.add_argument("--tables", nargs="+", choices=list(RAW_SCHEMAS), default=list(RAW_SCHEMAS))
    load.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master)
    if args.command == "import-csv":
        import_csv(spark, args.csv_dir, args.data_dir, args.tables)
        return 0
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
