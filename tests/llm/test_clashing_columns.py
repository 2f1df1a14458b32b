"""Columns that share names with an operator's own, and sessions without a
checkpoint folder.  All rows are made up for the tests."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from bankmart.llm import mixing, sharding


def test_other_columns_pass_through(spark):
    names = ["cuts", "_source", "mix_target", "_first", "_rank", "_place", "place", "first", "size", "span"]
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), (F.col("id") % 3).cast("string").alias("source"),
                                  *[F.concat(F.lit(n), F.col("id").cast("string")).alias(n) for n in names])
    for done, new in ((mixing.mix(docs), {"mix_source_size", "mix_target", "mix_copies"}), (sharding.shard(docs), {"shard", "slot"})):
        assert len(done.columns) == len(set(done.columns)) and set(done.columns) == set(docs.columns) | new
        rows = done.collect()
        assert len(rows) == 60 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names if n not in new)


PLAIN_SESSION = """
from pyspark.sql import SparkSession, functions as F
from bankmart.llm import quality, toxicity
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
good = "Some words follow each other here, and few of them are met twice. "
docs = spark.createDataFrame([(i, f"BUY {i}!! " * 40 if i % 2 else good + f"Text {i} ends.") for i in range(200)], "doc_id long, text string")
labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), (1 - F.col("doc_id") % 2).alias("quality"))
toxicity.train_toxicity(docs, labels)
scored = quality.with_quality(docs, quality.train_quality(docs, labels), name="score")
print("MEANS", *[r[1] for r in scored.groupBy(F.col("doc_id") % 2).agg(F.avg("score")).orderBy(F.col("(doc_id % 2)")).collect()])
"""


def test_models_without_a_checkpoint_folder():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION], capture_output=True, text=True, timeout=300, cwd=root)
    assert "MEANS" in done.stdout, done.stderr[-2000:]
    good, bad = map(float, done.stdout.split("MEANS")[1].split()[:2])
    assert good > 0.8 and bad < 0.2
