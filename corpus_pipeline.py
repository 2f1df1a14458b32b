"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder), where `folder` holds the labels and
the benchmark, and returns the documents it keeps.  `run` writes every stage's
documents as Parquet to the session's shared folder and reads them back as the
next one's input, so that a stage starts from files and not from a long plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.decontamination import drop_contaminated
from bankmart.llm.mixing import mix
from bankmart.llm.near_duplicates import drop_near_duplicates
from bankmart.llm.queries import table
from bankmart.llm.sharding import shard
from bankmart.llm.toxicity import train_toxicity, with_toxicity
from bankmart.session import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = train_toxicity(docs, table(spark, folder, "labels"))
    return with_toxicity(docs.select(COLUMNS), model).where("toxicity.score < 0.5").select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return (mix(docs).where("mix_copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select(COLUMNS))


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return shard(docs, shards=SHARDS).select(*COLUMNS, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; returns the last one's rows."""
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
