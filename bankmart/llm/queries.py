"""The operators over whole tables of a folder, each with its production
settings.  Every function takes (spark, folder) and returns one row per row of
the table it works on, unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.decontamination import contained_items
from bankmart.llm.filter_audit import filter_failures, filter_interactions
from bankmart.llm.mixing import mix, word_count
from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.quality import train_quality, with_quality
from bankmart.llm.sharding import shard
from bankmart.llm.token_counts import utf8_bytes, with_token_counts
from bankmart.llm.token_files import read_token_files, write_token_files
from bankmart.llm.toxicity import train_toxicity, with_toxicity
from bankmart.llm.training import fold
from bankmart.llm.vectors import linked_vectors
from bankmart.llm.warc import read_warc, write_warc
from bankmart.llm.whitening import whiten

TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (with_token_counts(docs).select("doc_id", utf8_bytes(F.col("text")).alias("n_bytes"), "n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives written from the table tell it when read."""
    return (read_warc(write_warc(table(spark, folder, "pages")), payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the
    held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return (with_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "toxicity.score",
                    (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.passages"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return linked_vectors(table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times all words takes,
    with sources weighing 5, 2 and 1 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(docs, size=F.col("size")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the
    held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out))
    return (with_quality(docs, model, name="score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every language, in every order."""
    return filter_interactions(filter_failures(table(spark, folder, "documents")), table(spark, folder, "labels"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as read back from packed files; id 1 ends each."""
    files = write_token_files(table(spark, folder, "documents"), end_id=1)
    return read_token_files(files, ids=False).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"))
