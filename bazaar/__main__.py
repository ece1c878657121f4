"""Command line: run one job over a folder of raw tables.

    python -m bazaar list
    python -m bazaar build FOLDER TARGET --shared DIR [--strict]
    python -m bazaar refresh EXPORTS TARGET --shared DIR [--schema NAME]
    python -m bazaar run JOB FOLDER [--star TARGET] [--shared DIR] [--show N] [--output PATH]

`build` builds the star from the raw tables, checks it and publishes it under
TARGET, replacing the last one. With --star, `run` reads that star instead of
building its own. DIR is a folder that every executor can reach.

`refresh` does everything from the exports on: it loads EXPORTS/<table>.csv,
publishes the staging views in the catalogue's schema NAME (marketplace), builds
the star under TARGET/star and checks it.

`run` prints the first N rows (20 by default) or, with --output, writes the
whole result as Parquet to PATH (a new folder).
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from bazaar import jobs
from bazaar.plans.build import build_star_schema
from bazaar.plans.publish import read_published
from bazaar.plans.refresh import refresh_from_files
from bazaar.session import STAR_CONF
from bazaar.sources.raw import RAW_TABLES, RawTables


def job_names() -> list[str]:
    tree = ast.parse(inspect.getsource(jobs))
    return [n.name for n in tree.body if isinstance(n, ast.FunctionDef) and not n.name.startswith("_")]


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description="Marketplace analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="write the whole result as Parquet to this new folder")
    run.add_argument("--star", help="read the star published here")
    build = sub.add_parser("build", help="build, check and publish the star")
    build.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    build.add_argument("target", help="folder of the published star")
    build.add_argument("--strict", action="store_true", help="publish nothing if a check fails")
    refresh = sub.add_parser("refresh", help="load exported CSV files, publish views, build and check the star")
    refresh.add_argument("exports", help="folder holding <table>.csv for each raw table")
    refresh.add_argument("target", help="folder of the raw tables and the star")
    refresh.add_argument("--schema", default="marketplace", help="catalogue schema of the views")
    for command in (run, build, refresh):
        command.add_argument("--shared", help="folder for intermediate tables, unless the session sets spark.checkpoint.dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0

    if spark is None:
        from bazaar.session import build_session

        spark = build_session(app_name=f"bazaar-{args.command}", shared_folder=args.shared)
    if args.command == "build":
        build_star_schema(spark, RawTables.from_parquet(spark, args.folder), args.target, strict=args.strict).show()
        read_published(spark, args.target, "reconciliation_report").show(100, truncate=False)
        return 0
    if args.command == "refresh":
        paths = {table: f"{args.exports.rstrip('/')}/{table}.csv" for table in RAW_TABLES}
        refresh_from_files(spark, paths, args.target, args.schema).show(100, truncate=False)
        read_published(spark, f"{args.target.rstrip('/')}/star", "reconciliation_report").show(100, truncate=False)
        return 0
    if args.star:
        spark.conf.set(STAR_CONF, args.star)
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
