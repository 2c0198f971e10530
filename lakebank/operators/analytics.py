"""Building blocks of the analytical reports over silver tables.

Reports aggregate transactions per card or account *before* joining them to
the master tables.  A popular card or account then reaches the join as one
pre-aggregated row per map task instead of all its transactions, so a hot key
cannot overload one task, and the joins move small per-key results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.functions import scalar as fx


def approved(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("status") == E.APPROVED)


def purchases(tx: DataFrame) -> DataFrame:
    """Card purchases (a card id is present)."""
    return tx.where(F.col("id_cartao").isNotNull())


def transfers(tx: DataFrame) -> DataFrame:
    """PIX transfers (no card id)."""
    return tx.where(F.col("id_cartao").isNull())


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of a DECIMAL(17,4) column, as DECIMAL(27,4)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(fx.MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(fx.MONEY_SUM)


def account_metrics(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Per account: cards, approved purchases on its cards, approved PIX sent and received.

    Each metric is aggregated on its own key first and the partial rows are
    stacked and summed, so no step joins raw transactions.
    """
    ok = approved(tx)
    per_card = (purchases(ok).groupBy("id_cartao")
                .agg(F.count(F.lit(1)).alias("n_compras"), money_sum("valor_total_transacao").alias("valor_compras")))
    card_rows = (cards.select("id_cartao", "id_conta").where(F.col("id_conta").isNotNull())
                 .join(per_card, "id_cartao", "left")
                 .select("id_conta", F.lit(1).cast("long").alias("n_cartoes"),
                         F.coalesce("n_compras", F.lit(0)).cast("long").alias("n_compras"),
                         F.coalesce("valor_compras", zero_money()).alias("valor_compras")))
    pix = transfers(ok)
    sent = (pix.where(F.col("id_conta_origem").isNotNull()).groupBy(F.col("id_conta_origem").alias("id_conta"))
            .agg(F.count(F.lit(1)).alias("n_pix_enviados"), money_sum("valor_total_transacao").alias("valor_pix_enviado")))
    recv = (pix.where(F.col("id_conta_destino").isNotNull()).groupBy(F.col("id_conta_destino").alias("id_conta"))
            .agg(F.count(F.lit(1)).alias("n_pix_recebidos"), money_sum("valor_total_transacao").alias("valor_pix_recebido")))
    metrics = ["n_cartoes", "n_compras", "valor_compras", "n_pix_enviados", "valor_pix_enviado",
               "n_pix_recebidos", "valor_pix_recebido"]
    stacked = (card_rows.unionByName(sent, allowMissingColumns=True)
               .unionByName(recv, allowMissingColumns=True))
    sums = []
    for m in metrics:
        zero = zero_money() if m.startswith("valor") else F.lit(0).cast("long")
        agg = money_sum(m) if m.startswith("valor") else F.sum(m).cast("long")
        sums.append(F.coalesce(agg, zero).alias(m))
    return stacked.groupBy("id_conta").agg(*sums)
