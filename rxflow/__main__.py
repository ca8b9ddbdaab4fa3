"""Command line: list the jobs or run one over a data directory.

    python -m rxflow list
    python -m rxflow run top_products_by_region /data/rx --show 20
    python -m rxflow run monthly_cost_by_region /data/rx --output /data/out/monthly
    python -m rxflow run refresh_all_layers /data/rx --warehouse /data/warehouse
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxflow.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding rx_bronze.parquet and the other tables")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--warehouse", help="folder of the stored tables that a loading or streaming job continues")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    job = getattr(jobs, args.job)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} stores no tables, so it takes no --warehouse")

    from rxflow.session import build_session

    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
