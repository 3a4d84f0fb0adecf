"""Command line: run one job and show its rows, or run the publishing batch.

    python -m jobsignal query score_topics /data/feeds --show 20
    python -m jobsignal query top_companies /data/feeds --country Canada --since 2024-02-01 --until 2024-03-31
    python -m jobsignal publish /data/feeds /data/published --min-volume 2000
    python -m jobsignal publish /data/csv /data/published --csv
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from .operators.reports import ALL, NO_FILTER, DashboardFilter
from .plans import jobs, publish
from .session import build_session
from .sources.csv_feeds import read_csv_feeds
from .sources.feeds import read_feeds


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__)


def dashboard_filter(args: argparse.Namespace) -> DashboardFilter:
    """The filter that the options set; an open end of the date range is far away."""
    dates = (args.since or dt.date(1, 1, 1), args.until or dt.date(9999, 12, 31)) if args.since or args.until else None
    return DashboardFilter(args.company or ALL, args.country or ALL, dates)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jobsignal")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one job over a folder of input tables")
    q.add_argument("name", choices=job_names())
    q.add_argument("input_dir")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--company", help="filter of the overview reports")
    q.add_argument("--country", help="filter of the overview reports")
    q.add_argument("--since", type=dt.date.fromisoformat, help="first day of the overview reports")
    q.add_argument("--until", type=dt.date.fromisoformat, help="last day of the overview reports")
    p = sub.add_parser("publish", help="compute and publish the nine analysis tables")
    p.add_argument("input_dir")
    p.add_argument("output_dir")
    p.add_argument("--csv", action="store_true", help="read {table}.csv instead of {table}.parquet")
    p.add_argument("--min-volume", type=int, default=2000)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "query":
        job = getattr(jobs, args.name)
        chosen = dashboard_filter(args)
        if chosen != NO_FILTER and "f" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} takes no filter")
        filters = {} if chosen == NO_FILTER else {"f": chosen}
        job(spark, args.input_dir, **filters).show(args.show, truncate=False)
    else:
        read = read_csv_feeds if args.csv else read_feeds
        publish.build_published_tables(spark, read(spark, args.input_dir), args.output_dir, min_volume=args.min_volume).show()


if __name__ == "__main__":
    main()
