"""Folders of tables that are published together, version by version.

Each version's tables lie in a folder of their own.  A version counts from the moment its
row is appended to the list of versions, the last step of publishing.  So readers find the
tables of one version only, and what a failed run wrote is never read.  Earlier versions
stay readable; delete their folders once nobody reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.tables import table_path


class Version(NamedTuple):
    number: int
    delivery: str
    folder: str


VERSIONS = "number long, delivery string, folder string"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions published under ``root``, none if there is nothing yet."""
    try:
        return spark.read.schema(VERSIONS).parquet(table_path(root, "versions"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def latest_version(spark: SparkSession, root: str) -> Version | None:
    last = versions(spark, root).orderBy(F.col("number").desc()).first()
    return Version(*last) if last else None


def publish(spark: SparkSession, root: str, delivery: str, write: Callable[[str], None]) -> Version:
    """Let ``write`` fill a new folder under ``root``, then make it the latest version.

    If ``write`` raises, the latest version stays as it was.  One publisher at a time.
    """
    last = latest_version(spark, root)
    new = Version(last.number + 1 if last else 1, delivery, table_path(root, f"tables-{uuid.uuid4().hex}"))
    write(new.folder)
    spark.createDataFrame([new], VERSIONS).coalesce(1).write.mode("append").parquet(table_path(root, "versions"))
    return new
