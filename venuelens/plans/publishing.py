"""Taking in whole deliveries: cleaned tables and reports are published together or not at all."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.plans.ingest import TABLES, write_cleaned
from venuelens.plans.reports import REPORT_TABLES, run_reports
from venuelens.sources.feeds import FEEDS, FeedSet
from venuelens.sources.tables import row_counts
from venuelens.sources.versions import latest_version, publish


class IncompleteDelivery(ValueError):
    """A delivery lacks a feed."""


def missing_feeds(feeds: FeedSet) -> list[str]:
    """Feeds that the delivery does not hold at all; an empty feed is not missing."""
    missing = []
    for name in FEEDS:
        try:
            feeds.feed(name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    return missing


def publish_delivery(feeds: FeedSet, root: str, delivery: str) -> str:
    """Clean a delivery, build its reports and publish all sixteen tables under ``root``.

    Returns their folder.  A delivery that lacks a feed is refused with `IncompleteDelivery`;
    after that, or any failure on the way, the tables of the delivery before stay published.
    """
    missing = missing_feeds(feeds)
    if missing:
        raise IncompleteDelivery(f"delivery {delivery} has no {', '.join(missing)}")

    def write(folder: str) -> None:
        write_cleaned(feeds, folder)
        run_reports(feeds.spark, folder, folder)
    return publish(feeds.spark, root, delivery, write).folder


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, delivery, row_count) of the sixteen tables published last."""
    last = latest_version(spark, root)
    if last is None:
        return spark.createDataFrame([], "table_name string, delivery string, row_count long")
    return row_counts(spark, last.folder, [*TABLES, *REPORT_TABLES]).select(
        "table_name", F.lit(last.delivery).alias("delivery"), "row_count")
