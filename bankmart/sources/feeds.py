"""Reading the bank's feeds under their fixed schemas.

A feed folder holds one Parquet dataset per feed (`txn_feed.parquet`,
`accounts.parquet`, ...), as typed by the landing system.  Every read names
the schema explicitly, so a changed delivery fails loudly instead of
drifting, and Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas


def feed_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One feed under its fixed schema (`schemas.FEEDS[name]`)."""
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(feed_path(source_dir, name))


class Feeds:
    """Lazy accessors for the eight feeds of one delivery folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            return read_feed(self.spark, self.source_dir, name)
        raise AttributeError(name)
