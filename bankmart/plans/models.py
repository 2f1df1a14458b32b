"""Machine-learning jobs: behavioural customer segments (k-means over the
customer profile) and a fraud classifier over labelled transactions.

Features are built with DataFrame expressions; training and scoring use
Spark ML, so both run distributed over the same partitions as the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config
from bankmart.plans import silver
from bankmart.plans.context import RunContext
from bankmart.sources.warehouse import write_table

SEGMENT_COUNT = 6
SEED = 42
# One in this many examples, chosen by a hash of the txn_id, is held out.
HOLDOUT_BUCKETS = 5


def _signed_log(c):
    c = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.signum(c) * F.log1p(F.abs(c))


PROFILE_FEATURES = ["total_balance", "txn_count", "debit_amount", "credit_amount", "active_loans",
                    "loan_outstanding", "monthly_emi", "active_cards", "fraud_txn_count"]


def customer_kmeans_segments(spark: SparkSession, source_dir: str, k: int = SEGMENT_COUNT) -> DataFrame:
    """Cluster customers into `k` behavioural segments from their profile:
    balances, spend, transaction counts, preferred channel and loans.
    Returns one row per profile row: customer_id, segment_id, distance to
    the segment's centre (in standardised units)."""
    profile = RunContext.of(spark, source_dir).customer_profile()
    feats = profile.select(
        "customer_id",
        *[_signed_log(c).alias(f"f_{c}") for c in PROFILE_FEATURES],
        *[(F.col("preferred_channel") == ch).cast("double").alias(f"ch_{ch.lower()}")
          for ch in config.CANONICAL_CHANNELS])
    inputs = [c for c in feats.columns if c != "customer_id"]
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment_id"),
    ])
    model = stages.fit(feats)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vec, F.element_at(centre_col, F.col("segment_id") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("customer_id", F.col("segment_id").cast("int"), dist.alias("distance"))


# -- fraud model ---------------------------------------------------------------

FRAUD_FEATURES = ["log_amount", "amount_missing", "hour", "is_night", "new_device", "no_device",
                  "is_debit", "is_credit"] + [f"ch_{c.lower()}" for c in config.CANONICAL_CHANNELS]


def transaction_features(transactions: DataFrame, standardized: DataFrame) -> DataFrame:
    """One feature row per row of `transactions`, from the row itself and what
    its account had done before it in `standardized`: whether the device is new
    to the account (no earlier use), the hour, the amount, the channel and the
    type.  Keeps txn_id and posting_date."""
    first_use = (standardized.where(F.col("account_id").isNotNull() & F.col("device_id").isNotNull())
                 .groupBy("account_id", "device_id").agg(F.min("txn_ts").alias("_first_use")))
    # Rows without a device have no first use to look up; left out of the join,
    # they don't meet in one task.
    with_device = transactions.where(F.col("device_id").isNotNull()).join(first_use, ["account_id", "device_id"], "left")
    rows = with_device.unionByName(transactions.where(F.col("device_id").isNull()), allowMissingColumns=True)
    hour = F.coalesce(F.hour("txn_ts"), F.lit(-1))
    feats = rows.select(
        "txn_id", "posting_date",
        F.log1p(F.abs(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        hour.cast("double").alias("hour"),
        hour.between(0, 5).cast("double").alias("is_night"),
        F.coalesce(F.col("txn_ts") <= F.col("_first_use"), F.lit(False)).cast("double").alias("new_device"),
        F.col("device_id").isNull().cast("double").alias("no_device"),
        (F.col("txn_type") == config.TXN_DEBIT).cast("double").alias("is_debit"),
        (F.col("txn_type") == config.TXN_CREDIT).cast("double").alias("is_credit"),
        *[F.coalesce(F.col("channel") == ch, F.lit(False)).cast("double").alias(f"ch_{ch.lower()}")
          for ch in config.CANONICAL_CHANNELS])
    return feats.fillna(0.0, FRAUD_FEATURES)


def silver_with_devices(ctx: RunContext) -> DataFrame:
    """The silver transactions with the device of each, which silver leaves out.
    The silver build has staged them with their accounts."""
    ctx.silver_transactions()
    return silver.label(ctx.read("staging", "standardized"), ctx.feeds.fraud_labels, ("device_id",))


def labelled_examples(ctx: RunContext) -> DataFrame:
    """One example per labelled silver txn_id; positive if any label says 1."""
    labels = (ctx.feeds.fraud_labels.where(F.col("is_fraud").isin(0, 1))
              .groupBy("txn_id").agg(F.max("is_fraud").cast("double").alias("label")))
    labelled = silver_with_devices(ctx).join(labels.select("txn_id"), "txn_id", "left_semi")
    # Two corrections of one id give two rows; they make one example.
    features = (transaction_features(labelled, ctx.standardized())
                .groupBy("txn_id").agg(*[F.max(c).alias(c) for c in FRAUD_FEATURES]))
    examples = features.join(labels, "txn_id")
    held_out = F.pmod(F.xxhash64("txn_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return examples.withColumn("is_test", held_out)


def _model_path(ctx: RunContext) -> str:
    return ctx.path("models", "fraud_classifier")


def _auc(model: PipelineModel, df: DataFrame) -> float:
    scored = model.transform(df)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def train_fraud_model(ctx: RunContext) -> tuple[PipelineModel, DataFrame]:
    examples = labelled_examples(ctx).persist()
    train = examples.where(~F.col("is_test"))
    test = examples.where(F.col("is_test"))
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, seed=SEED),
    ])
    model = stages.fit(train)
    model.write().overwrite().save(_model_path(ctx))
    ctx.mark_built("models.fraud")
    counts = examples.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test"),
        F.count_if(F.col("is_test") & (F.col("label") == 1.0)).alias("positives_test")).first()
    auc = _auc(model, test)
    examples.unpersist()
    report = ctx.spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], counts["positives_test"], float(auc))],
        "n_train bigint, n_test bigint, positives_test bigint, auc_roc double")
    return model, report


def fraud_model_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the fraud classifier, save it, and report held-out quality."""
    _, report = train_fraud_model(RunContext.of(spark, source_dir))
    return report


def fraud_model_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every silver transaction; scores are written partitioned by
    posting_date and returned read back."""
    ctx = RunContext.of(spark, source_dir)
    ctx.ensure("models.fraud", lambda: train_fraud_model(ctx))
    model = PipelineModel.load(_model_path(ctx))
    scored = model.transform(transaction_features(silver_with_devices(ctx), ctx.standardized()))
    scores = scored.select("txn_id", "posting_date",
                           vector_to_array("probability")[1].alias("fraud_score"))
    path = ctx.fresh_path("gold", "fraud_scores")
    write_table(scores, path, partition_by="posting_date")
    ctx.adopt("gold", "fraud_scores", path)
    return spark.read.parquet(path).select("txn_id", "posting_date", "fraud_score")

