"""Graph, approximate and sampling jobs over silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank.functions import draws
from lakebank.functions import scalar as fx
from lakebank.operators import analytics as A
from lakebank.operators import graph as GR
from lakebank.plans.common import Layers
from lakebank.plans.reports import merchant_totals


def _approved_pix_edges(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    pix = A.transfers(A.approved(Layers(spark, root, silver).transactions))
    return pix.select(F.col("id_conta_origem").alias("src"), F.col("id_conta_destino").alias("dst"))


def pix_transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the approved-PIX graph (direction ignored)."""
    cc = GR.connected_components(_approved_pix_edges(spark, root))
    return cc.select(F.col("node").alias("id_conta"), F.col("component").alias("componente"), "tamanho")


def pix_account_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts over distinct approved-PIX sender-to-receiver pairs."""
    pr = GR.pagerank(_approved_pix_edges(spark, root))
    return pr.select(F.col("node").alias("id_conta"), "rank")


def _payers(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    tx = Layers(spark, root, silver).transactions
    return tx.select(F.to_date("timestamp_transacao").alias("data"), fx.channel().alias("canal"),
                     F.coalesce("id_cartao", "id_conta_origem").alias("pagador"))


def approx_daily_distinct_payers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct payers per day and channel from HyperLogLog++ sketches (relative error ``rsd``)."""
    return _payers(spark, root).groupBy("data", "canal").agg(
        F.approx_count_distinct("pagador", rsd).alias("n_pagadores"))


def amount_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 10000, silver: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of approved purchase amounts per category.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most 1/``accuracy`` of the group size, and each result is one of the amounts.
    """
    tx = A.purchases(A.approved(Layers(spark, root, silver).transactions))
    tx = tx.where(F.col("categoria").isNotNull() & F.col("valor_total_transacao").isNotNull())
    q = F.percentile_approx(F.col("valor_total_transacao").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = tx.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("categoria", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def stratified_transaction_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                                  seed: int = 42, silver: str | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of silver transactions, the same in every stratum.

    Each transaction is kept when a hash of (seed, id) falls below ``fraction``,
    so the choice does not depend on partitioning or on the other rows, and
    every (channel, status) stratum is sampled at the same rate.
    """
    tx = Layers(spark, root, silver).transactions
    keep = draws.uniform(seed, "amostra", F.col("id_transacao")) < fraction
    return tx.where(keep).select("id_transacao", fx.channel().alias("canal"), "status", "valor_total_transacao")


def approx_top_merchants(spark: SparkSession, root: str, top: int = 20, silver: str | None = None) -> DataFrame:
    """The ``top`` merchants by approved purchases.

    Counts come from a distributed aggregation (partial counts per task, merged
    after the shuffle), so they are exact; only the final ``top`` rows reach
    one task.
    """
    totals = merchant_totals(Layers(spark, root, silver).transactions, [])
    return (totals.orderBy(F.col("n").desc(), F.col("estabelecimento")).limit(top)
            .select("estabelecimento", F.col("n").alias("n_estimado")))
