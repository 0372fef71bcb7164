"""Command line: ``python -m rentlake list`` or
``python -m rentlake run JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--master URL]``.

Without ``--out`` the first rows are printed; with it the whole result is written."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentlake", description="Rental listing analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    from rentlake.plans.catalog import JOBS
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; run 'python -m rentlake list'", file=sys.stderr)
        return 2
    from rentlake.session import build_session
    from rentlake.sources import sinks
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            sinks.write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.rows, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
