"""Money-flow graph analytics: rings of linked accounts and the accounts
that collect funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import config
from bankmart.operators.graph import connected_components, pagerank
from bankmart.plans.context import RunContext


def transfer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of accounts linked by any transfer.  Every account or
    counterparty value is a node; a row naming two different values links
    them.  Returns (node, component = smallest node in it, component_size)."""
    rows = RunContext.of(spark, source_dir).standardized()
    nodes = (rows.select(F.col("account_id").alias("node"))
             .unionByName(rows.select(F.col("counterparty_account").alias("node")))
             .where(F.col("node").isNotNull()))
    edges = (rows.where(F.col("account_id").isNotNull() & F.col("counterparty_account").isNotNull()
                        & (F.col("account_id") != F.col("counterparty_account")))
             .select(F.col("account_id").alias("src"), F.col("counterparty_account").alias("dst")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def transfer_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of accounts in the graph of successful money movements:
    a debit moves money from the account to its counterparty, a credit the
    other way; repeated movements weigh an edge."""
    rows = RunContext.of(spark, source_dir).standardized().where(
        (F.col("status") == config.TXN_SUCCESS) & F.col("account_id").isNotNull()
        & F.col("counterparty_account").isNotNull() & (F.col("account_id") != F.col("counterparty_account")))
    debit = F.col("txn_type") == config.TXN_DEBIT
    credit = F.col("txn_type") == config.TXN_CREDIT
    flows = rows.where(debit | credit).select(
        F.when(debit, F.col("account_id")).otherwise(F.col("counterparty_account")).alias("src"),
        F.when(debit, F.col("counterparty_account")).otherwise(F.col("account_id")).alias("dst"))
    edges = flows.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pagerank(edges, config.PAGERANK_DAMPING, config.PAGERANK_TOLERANCE)
