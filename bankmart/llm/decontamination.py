"""Benchmark items inside training documents, by MinHash containment search.

An item counts as contained where a document holds at least a given share of
its distinct word shingles.  Items are partitioned by size.  An item's sketch
is its shingles with the smallest hashes; a partition's sketches are just
longer than the number of shingles that its items may lack.  So every document
that contains an item holds at least one shingle of the item's sketch, however
long the document is, and none is missed.  The documents found that way are
then compared with the items' full shingle sets.

All work is DataFrame expressions on 64-bit hashes of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000   # largest table of hashes sent to all tasks


def shingles(text: str, words: int) -> Column:
    """Hashes of the runs of `words` words; a shorter text's whole sequence.
    Words are runs of characters other than ASCII white space in lower case."""
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+")

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - F.lit(words)),
                           lambda i: F.xxhash64(*[w[i + F.lit(k)] for k in range(words)]))
        return F.when(F.size(w) >= words, runs).when(F.size(w) > 0, F.array(F.xxhash64(w)))

    # A one-element array binds the words, so that each text is split once.
    return F.transform(F.array(F.filter(tokens, lambda t: t != "")), hashed)[0]


def _sent(table: DataFrame) -> DataFrame:
    """A hint to broadcast `table` if it is small enough; else a plain join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_sketches(items: DataFrame, percent: int) -> DataFrame:
    """The sketch (item, hash) of every item given as rows (item, hash)."""
    own = Window.partitionBy("item")
    # Sizes from one power of two to the next form a partition.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.count(F.lit(1)).over(own))))
    length = F.floor(largest * (100 - percent) / 100) + 1
    return (items.withColumn("length", length).withColumn("rank", F.row_number().over(own.orderBy("hash")))
            .where("rank <= length").select("item", "hash"))


def _document(key: str, text: str) -> Column:
    """What tells documents apart: the key, or the text where the key is NULL.
    Inside a struct, NULL equals NULL in joins."""
    return F.struct(F.col(key).alias("key"), F.when(F.col(key).isNull(), F.sha2(F.col(text).cast("binary"), 256)).alias("text"))


def contained_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text_col: str = "text",
                    item_key: str = "item_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Every pair of a document and a benchmark item of whose shingles it
    holds `percent` per cent or more: (key, item_key, shared, containment).

    NULL and empty texts and items contain nothing and are not contained.  An
    item of fewer words than a shingle is only found where it is a whole
    document.  Rows that repeat an id count as one document or item; with a
    NULL key, each distinct text is a document.  Other columns are not read."""
    return (_contained(docs, benchmark, key, text_col, item_key, words, percent)
            .select(F.col("doc.key").alias(key), F.col("item").alias(item_key), "shared",
                    (F.col("shared") / F.col("size")).alias("containment")))


def _contained(docs: DataFrame, benchmark: DataFrame, key: str, text_col: str, item_key: str, words: int,
               percent: int) -> DataFrame:
    """The pairs as (doc, item, shared, size)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(_document(key, text_col).alias("doc"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    items = (benchmark.select(F.col(item_key).alias("item"), F.explode(shingles(text_col, words)).alias("hash"))
             .distinct().checkpoint())
    sketches = item_sketches(items, percent)
    known = (items.select("hash", F.lit(False).alias("sketched")).union(sketches.select("hash", F.lit(True)))
             .groupBy("hash").agg(F.max("sketched").alias("sketched")).checkpoint())
    # Texts are read once and stay where they are; only shingles that some item has go on.
    hits = (texts.select("doc", F.explode(shingles("text", words)).alias("hash"))
            .join(_sent(known), "hash").distinct().checkpoint())
    found = hits.where("sketched").select("doc").distinct()
    sizes = items.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    shared = (hits.join(found, "doc", "left_semi").join(_sent(items), "hash")
              .groupBy("doc", "item").agg(F.count(F.lit(1)).alias("shared")))
    return shared.join(sizes, "item").where(F.col("shared") * 100 >= F.col("size") * percent)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text_col: str = "text",
                      item_key: str = "item_id", words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without those that contain a benchmark item; all other rows and
    all columns stay as they are."""
    found = (_contained(docs, benchmark, key, text_col, item_key, words, percent)
             .select(F.col("doc").alias("_contaminated")).distinct())
    return docs.join(found, _document(key, text_col) == F.col("_contaminated"), "left_anti")
