"""Command line: run the whole job, or one job, over a feeds folder.

    python -m touchline land --source TABLE --landing DIR
    python -m touchline refresh --feeds DIR --store DIR [--exports DIR] [--landed-json]
    python -m touchline run plans.reports.standings_from_feeds --feeds DIR [--output DIR]

`land` copies every file that the listings of the source's releases call for,
and fails if one is missing; TABLE holds the source's files as Parquet, with the
columns path and content. `refresh` writes the raw, cleaned and summary tables under --store and the
CSV exports under --exports, and prints the row count of every table. `run`
calls any `<module>.<name>_from_feeds` job and prints its first rows, or
writes all of them as Parquet to --output.
"""

from __future__ import annotations

import argparse
import importlib

from touchline.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline")
    parser.add_argument("--cores", type=int, default=8)
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="remote source -> landing storage")
    land.add_argument("--source", required=True)
    land.add_argument("--landing", required=True)

    refresh = sub.add_parser("refresh", help="raw -> cleaned -> summary tables and CSV exports")
    refresh.add_argument("--feeds", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--exports")
    refresh.add_argument("--landed-json", action="store_true", help="feeds are landed JSON files")

    run = sub.add_parser("run", help="one job, such as plans.reports.standings_from_feeds")
    run.add_argument("job")
    run.add_argument("--feeds", required=True)
    run.add_argument("--output")
    run.add_argument("--rows", type=int, default=20)

    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    if args.command == "land":
        from touchline.sources.releases import land_releases, require_landed

        report = land_releases(spark.read.parquet(args.source), args.landing)
        report.groupBy("feed", "status").count().show()
        require_landed(report)
    elif args.command == "refresh":
        from touchline.plans.refresh import full_refresh
        from touchline.sources.feeds import Feeds
        from touchline.sources.tables import TableStore

        store = TableStore(spark, args.store)
        exports = args.exports or f"{args.store.rstrip('/')}/exports"
        full_refresh(Feeds(spark, args.feeds, landed_json=args.landed_json), store, exports).show(truncate=False)
    else:
        module, _, name = args.job.rpartition(".")
        job = getattr(importlib.import_module(f"touchline.{module}"), name)
        df = job(spark, args.feeds)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
