"""Command line: run the ingest stage, the report stage, or any single job.

    spark-submit --py-files venuelens.zip venuelens/__main__.py ingest --feeds F --out CLEAN
    spark-submit --py-files venuelens.zip venuelens/__main__.py reports --clean CLEAN --out R
    spark-submit --py-files venuelens.zip venuelens/__main__.py job checkins_monthly \\
        --feeds F --out RESULT

(or ``python -m venuelens --master 'local[8]' ...`` on one machine).  Outputs are Parquet
folders; each run replaces them whole.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from venuelens import jobs
from venuelens.plans import ingest, reports
from venuelens.session import build_session
from venuelens.sources.feeds import FeedSet


def _feeds(spark: SparkSession, args: argparse.Namespace) -> FeedSet:
    renames: dict[str, dict[str, str]] = {}
    for item in args.rename:
        field, known = item.split("=")
        feed, name = field.split(".")
        renames.setdefault(feed, {})[name] = known
    return FeedSet(spark, args.feeds, args.format, renames)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="venuelens")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest", help="clean the five feeds into ten tables")
    p_ingest.add_argument("--feeds", required=True)
    p_ingest.add_argument("--out", required=True)
    p_reports = sub.add_parser("reports", help="build the six reports from cleaned tables")
    p_reports.add_argument("--clean", required=True)
    p_reports.add_argument("--out", required=True)
    p_job = sub.add_parser("job", help="run one job over the feeds and write its result")
    p_job.add_argument("name")
    p_job.add_argument("--feeds", required=True)
    p_job.add_argument("--out", required=True)
    for p_feeds in (p_ingest, p_job):
        p_feeds.add_argument("--format", default="parquet", choices=["parquet", "json"])
        p_feeds.add_argument("--rename", action="append", default=[], metavar="FEED.FIELD=KNOWN",
                             help="a field that the delivery names differently, for example "
                                  "members.joined_at=member_since")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "ingest":
        ingest.run_ingest(_feeds(spark, args), args.out).show(truncate=False)
    elif args.command == "reports":
        reports.run_reports(spark, args.clean, args.out).show(truncate=False)
    else:
        feeds = args.feeds if args.name.startswith("stream_") else _feeds(spark, args)
        getattr(jobs, args.name)(spark, feeds).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
