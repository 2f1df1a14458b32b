"""Feeds as headered CSV files.

`write_feed_csv` and `read_feed_csv` keep the landing system's layout for
transactions: one file per source path, under its dt=YYYY-MM-DD folder.
`read_csv` reads ordinary CSV files of any feed from anywhere.

Text is kept verbatim (leading and trailing spaces and tabs too) and
read under the fixed feed schema, binding columns by position.  A NULL
is an empty field, so an empty string also reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bankmart import config, schemas
from bankmart.functions import delivery_date

# Verbatim text: no trimming either way, NULL and empty both as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "multiLine": "true",
}

_LAYOUT = StructType([StructField("dt", StringType(), True), StructField("file", StringType(), True)])


def write_feed_csv(feed: DataFrame, root: str) -> None:
    """Write feed rows (12 columns + source_file, line_no) as one CSV file per
    source_file, rows in line order.  Each file goes to one task, so a file
    is written whole and in order; files are spread across tasks."""
    dt = F.regexp_extract("source_file", config.DELIVERY_DATE_PATTERN, 1)
    rows = feed.select(*schemas.TXN_COLUMNS, "line_no",
                       F.when(dt != "", dt).alias("dt"), F.col("source_file").alias("file"))
    ordered = rows.repartition("file").sortWithinPartitions("dt", "file", "line_no").drop("line_no")
    writer = ordered.write.mode("overwrite").partitionBy("dt", "file")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(root)


def read_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read feed CSV files back under the fixed schema (no inference): the 12
    feed columns, the original source path and the delivery date taken from
    the written path."""
    reader = spark.read.schema(StructType(schemas.TXN_FEED.fields + _LAYOUT.fields))
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(root)
    return df.select(*schemas.TXN_COLUMNS, F.col("file").alias("source_file"),
                     delivery_date(F.col("_metadata.file_path")).alias("ingest_date"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Ordinary headered CSV files under `schema`, with the name of each row's
    file in `file_name`.  `path` may hold wildcards.

    Fields may be quoted, quotes in them being doubled, and may hold commas and
    line breaks.  So a file can only be read from its start, by one task.  Empty
    fields are NULL, quoted or not."""
    reader = spark.read.schema(schema).option("escape", '"')
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path).select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in schema],
                                   F.col("_metadata.file_name").alias("file_name"))
