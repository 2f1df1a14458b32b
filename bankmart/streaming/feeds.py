"""Streaming jobs over feed files arriving in a landing folder.

Every job reads files as they arrive (oldest first, up to a bounded size per
micro-batch), keeps its progress and state in a checkpoint folder, and
writes through an exactly-once sink, so a stop and restart at any point
neither loses nor repeats a file.  Jobs chain through their sinks: the
deduplicated stream is itself a table that the mart streams read as a
stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from bankmart import config, schemas
from bankmart.functions import delivery_date
from bankmart.functions.money import rate_bps, sum_if, to_money
from bankmart.operators.keyed import few_rows
from bankmart.plans import silver as silver_steps
from bankmart.plans.bronze import BRONZE_TXN_COLUMNS

DEDUP_SCHEMA = StructType(schemas.TXN_FEED_LANDED.fields + [StructField("ingest_date", DateType(), True)])


# Every micro-batch looks up whole tables and may rewrite many days.  So its size
# counts, not its number of files: many small files make no more batches.
BATCH_BYTES = 1 << 30


def feed_stream(spark: SparkSession, landing_dir: str, schema: StructType = schemas.TXN_FEED_LANDED,
                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Feed rows from Parquet files arriving in `landing_dir`."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing_dir))


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a scheduled run)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- landing -------------------------------------------------------------------


def land_stream(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str) -> None:
    """Append arriving feed files to bronze, partitioned by delivery date;
    ingest_ts is the micro-batch's processing time."""
    rows = (feed_stream(spark, landing_dir)
            .withColumn("ingest_date", delivery_date("source_file"))
            .withColumn("ingest_ts", F.current_timestamp())
            .select(*BRONZE_TXN_COLUMNS))
    run_to_end(rows.writeStream.format("parquet").option("path", bronze_path)
               .partitionBy("ingest_date").outputMode("append"), checkpoint)


# -- deduplication ---------------------------------------------------------------


def newly_seen(batch: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """The earliest delivered row of every txn_id (NULL ids are one id) that no
    earlier micro-batch has emitted.  The emitted rows are the state: of them,
    only the ids are read, and whole rows are kept nowhere else."""
    rows = silver_steps.deduplicate(batch)
    if batch_id == 0:
        return rows
    emitted = (batch.sparkSession.read.schema(StructType([*DEDUP_SCHEMA.fields, StructField("batch", LongType())]))
               .parquet(out_path).where(F.col("batch") < batch_id).select("txn_id"))
    if not emitted.where(F.col("txn_id").isNull()).isEmpty():
        rows = rows.where(F.col("txn_id").isNotNull())
    # Ids delivered again are few, so they are found by ids alone and sent to the rows.  A
    # micro-batch is bounded, so its ids are kept in memory and neither side is sorted.
    again = few_rows(emitted.join(batch.select("txn_id").hint("shuffle_hash"), "txn_id", "left_semi"))
    return rows.join(again or emitted, "txn_id", "left_anti").select(*rows.columns)


def read_deduplicated(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(DEDUP_SCHEMA).parquet(out_path).select(*[f.name for f in DEDUP_SCHEMA.fields])


def run_dedup(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, consumers=(),
              columns: list[str] | None = None) -> None:
    """Emit the first delivery of every id once.  Each micro-batch's new rows
    are written under their batch id (a replayed batch rewrites the same
    rows) and handed to `consumers(rows, batch_id)`, which maintain the
    marts from them in the same idempotent way.

    A stream that only feeds marts may name the `columns` that they read: just
    these and the ids are then stored, and all others are NULL to its readers."""
    stored = [f.name for f in DEDUP_SCHEMA.fields if columns is None or f.name in ("txn_id", *columns)]

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_path, f"batch={batch_id}")
        newly_seen(batch, out_path, batch_id).select(*stored).write.mode("overwrite").parquet(path)
        rows = spark.read.schema(DEDUP_SCHEMA).parquet(path)
        for consume in consumers:
            consume(rows, batch_id)

    run_to_end(feed_stream(spark, landing_dir).writeStream.foreachBatch(sink), checkpoint)


def standardized_rows(rows: DataFrame) -> DataFrame:
    """Deduplicated rows through the standardising rules (no corrections)."""
    return silver_steps.standardize(
        rows.select(*schemas.TXN_COLUMNS).withColumn("record_source", F.lit(config.SOURCE_ORIGINAL)))


# -- marts -----------------------------------------------------------------------
#
# A mart is kept as one small delta aggregate per micro-batch (written under
# the batch id, so a replay rewrites it), and read as the sum of its deltas.
# Late rows land in the delta of the batch that delivers them: nothing is
# dropped for lateness and nothing is counted twice.


# Every this many micro-batches the deltas are rolled up into one base table.
COMPACT_EVERY = 100


def _delta_writer(mart_path: str, build, schema: str, keys: list[str], every: int = COMPACT_EVERY):
    def consume(rows: DataFrame, batch_id: int) -> None:
        build(rows).write.mode("overwrite").parquet(os.path.join(mart_path, "deltas", f"batch={batch_id}"))
        if every and batch_id > 0 and batch_id % every == 0:
            compact_deltas(rows.sparkSession, mart_path, schema, keys, batch_id)
    return consume


def _latest_base(spark: SparkSession, mart_path: str, schema: str) -> int:
    try:
        base = spark.read.schema(f"{schema}, upto bigint").parquet(os.path.join(mart_path, "base"))
        latest = base.agg(F.max("upto")).first()[0]
    except Exception:
        return -1
    return -1 if latest is None else int(latest)


def _deltas(spark: SparkSession, mart_path: str, schema: str) -> DataFrame:
    """All of a mart's pre-aggregated rows: the latest base table plus the
    deltas of the batches after it."""
    upto = _latest_base(spark, mart_path, schema)
    deltas = (spark.read.schema(f"{schema}, batch bigint").parquet(os.path.join(mart_path, "deltas"))
              .where(F.col("batch") > upto).drop("batch"))
    if upto < 0:
        return deltas
    base = spark.read.parquet(os.path.join(mart_path, "base", f"upto={upto}"))
    return base.select(*deltas.columns).unionByName(deltas)


def compact_deltas(spark: SparkSession, mart_path: str, schema: str, keys: list[str], upto: int) -> None:
    """Roll the deltas of batches up to `upto` into one base table keyed by
    `keys` (measures are summed), so reads stop scanning one small file set
    per micro-batch.  Deltas are left in place; readers skip those the base
    covers.  Re-running for the same batch rewrites the same base."""
    latest = _latest_base(spark, mart_path, schema)
    if latest >= upto:
        return
    deltas = (spark.read.schema(f"{schema}, batch bigint").parquet(os.path.join(mart_path, "deltas"))
              .where((F.col("batch") > latest) & (F.col("batch") <= upto)).drop("batch"))
    measures = [c for c in deltas.columns if c not in keys]
    source = deltas
    if latest >= 0:
        base = spark.read.parquet(os.path.join(mart_path, "base", f"upto={latest}"))
        source = base.select(*deltas.columns).unionByName(deltas)
    rolled = source.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).select(*source.columns)
    rolled.write.mode("overwrite").parquet(os.path.join(mart_path, "base", f"upto={upto}"))


FRAUD_DELTA = ("posting_date date, channel string, txn_count bigint, txn_amount decimal(28,2),"
               " fraud_count bigint, fraud_amount decimal(28,2)")


def channel_fraud_daily_consumer(accounts: DataFrame, fraud_labels: DataFrame, mart_path: str,
                                 compact_every: int = COMPACT_EVERY):
    """Maintains the daily fraud-by-channel mart; accounts and labels are
    static lookups."""
    def build(rows: DataFrame) -> DataFrame:
        checked = silver_steps.attach_accounts(standardized_rows(rows), accounts)
        ok = silver_steps.label(checked, fraud_labels).where(F.col("status") == config.TXN_SUCCESS)
        return ok.groupBy("posting_date", "channel").agg(
            F.count("txn_id").alias("txn_count"), F.sum("amount").alias("txn_amount"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
            sum_if(F.col("is_fraud"), "amount").alias("fraud_amount"))
    return _delta_writer(mart_path, build, FRAUD_DELTA, ["posting_date", "channel"], compact_every)


def read_channel_fraud_daily(spark: SparkSession, mart_path: str) -> DataFrame:
    mart = _deltas(spark, mart_path, FRAUD_DELTA).groupBy("posting_date", "channel").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"),
        F.sum("fraud_count").alias("fraud_count"), F.sum("fraud_amount").alias("fraud_amount"))
    return mart.select("posting_date", "channel", "txn_count", to_money("txn_amount").alias("txn_amount"),
                       "fraud_count", to_money("fraud_amount").alias("fraud_amount"),
                       rate_bps("fraud_count", "txn_count").alias("fraud_rate_bps"))


def _wall_time(ts: str):
    """The timestamp as zone-less wall time, so windows align to local midnight."""
    return F.col(ts).cast("timestamp_ntz")


SPEND_INPUTS = ["txn_ts", "amount", "channel", "status"]
SPEND_DELTA = "txn_date date, channel string, txn_count bigint, total_amount decimal(28,2)"


def daily_channel_spend_consumer(mart_path: str, compact_every: int = COMPACT_EVERY):
    """Event-time one-day windows of successful spend per channel."""
    def build(rows: DataFrame) -> DataFrame:
        ok = standardized_rows(rows).where(F.col("txn_ts").isNotNull() & (F.col("status") == config.TXN_SUCCESS))
        agg = ok.groupBy(F.window(_wall_time("txn_ts"), "1 day").alias("w"), "channel").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        return agg.select(F.to_date(F.col("w.start")).alias("txn_date"), "channel", "txn_count", "total_amount")
    return _delta_writer(mart_path, build, SPEND_DELTA, ["txn_date", "channel"], compact_every)


def read_daily_channel_spend(spark: SparkSession, mart_path: str) -> DataFrame:
    return _deltas(spark, mart_path, SPEND_DELTA).groupBy("txn_date", "channel").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


VELOCITY_DELTA = ("account_id string, window_start timestamp, window_end timestamp, txn_count bigint,"
                  " total_amount decimal(28,2)")


def velocity_consumer(mart_path: str, span_minutes: int = config.BURST_WINDOW_SECONDS // 60,
                      compact_every: int = COMPACT_EVERY):
    """Transactions per account in tumbling event-time windows."""
    def build(rows: DataFrame) -> DataFrame:
        std = standardized_rows(rows).where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
        agg = std.groupBy("account_id", F.window(_wall_time("txn_ts"), f"{span_minutes} minutes").alias("w")).agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        return agg.select("account_id", F.col("w.start").cast("timestamp").alias("window_start"),
                          F.col("w.end").cast("timestamp").alias("window_end"), "txn_count", "total_amount")
    return _delta_writer(mart_path, build, VELOCITY_DELTA, ["account_id", "window_start", "window_end"],
                         compact_every)


def read_velocity_alerts(spark: SparkSession, mart_path: str, min_rows: int = config.BURST_MIN_ROWS) -> DataFrame:
    """Windows holding at least `min_rows` transactions."""
    totals = _deltas(spark, mart_path, VELOCITY_DELTA).groupBy("account_id", "window_start", "window_end").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
    return totals.where(F.col("txn_count") >= min_rows)


# -- corrections -------------------------------------------------------------------


def run_corrections_upsert(spark: SparkSession, landing_dir: str, seen_path: str, accounts: DataFrame,
                           fraud_labels: DataFrame, silver_path: str, quarantine_path: str,
                           checkpoint: str) -> None:
    """Merge each micro-batch of corrections into silver by txn_id.  Every
    correction is first recorded under its batch id; the merge then
    recomputes the batch's ids (and the id-less corrections) from all
    corrections seen so far, so a batch replayed after a restart leaves the
    tables unchanged."""
    from bankmart.plans.merge import merge_corrections

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(*schemas.TXN_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(seen_path, f"batch={batch_id}"))
        seen = spark.read.parquet(seen_path).where(F.col("batch") <= batch_id)
        ids = batch.select("txn_id").where(F.col("txn_id").isNotNull()).distinct()
        # Every correction so far for this batch's ids, and every id-less one.
        merge_corrections(spark, seen.join(ids, "txn_id", "left_semi").select(*schemas.TXN_COLUMNS)
                          .unionByName(seen.where(F.col("txn_id").isNull()).select(*schemas.TXN_COLUMNS)),
                          accounts, fraud_labels, silver_path, quarantine_path)

    stream = feed_stream(spark, landing_dir)
    run_to_end(stream.writeStream.foreachBatch(upsert), checkpoint)

