"""Analytical reports over the silver layer computed from bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.functions import scalar as fx
from lakebank.operators import analytics as A
from lakebank.plans.common import Layers

TS = "timestamp_transacao"
amount = "valor_total_transacao"


def customer_monthly_spend(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Approved card purchases and PIX sent per customer and month (yyyy-MM)."""
    ly = Layers(spark, root, silver)
    tx = A.approved(ly.transactions).where(F.col(TS).isNotNull()).withColumn("mes", F.date_format(F.col(TS), "yyyy-MM"))
    per_card = (A.purchases(tx).groupBy("id_cartao", "mes")
                .agg(F.count(F.lit(1)).alias("n_compras"), A.money_sum(amount).alias("valor_compras")))
    per_acct = (A.transfers(tx).groupBy(F.col("id_conta_origem").alias("id_conta"), "mes")
                .agg(F.count(F.lit(1)).alias("n_pix"), A.money_sum(amount).alias("valor_pix")))
    known = ly.customers.select("id_cliente")
    accts = ly.accounts.select("id_conta", "id_cliente").join(known, "id_cliente")
    owners = ly.cards.select("id_cartao", "id_conta").join(accts, "id_conta")
    buys = (per_card.join(owners, "id_cartao").groupBy("id_cliente", "mes")
            .agg(F.sum("n_compras").alias("n_compras"), A.money_sum("valor_compras").alias("valor_compras")))
    sent = (per_acct.join(accts, "id_conta").groupBy("id_cliente", "mes")
            .agg(F.sum("n_pix").alias("n_pix"), A.money_sum("valor_pix").alias("valor_pix")))
    both = buys.join(sent, ["id_cliente", "mes"], "full")
    return both.select(
        "id_cliente", "mes",
        F.coalesce("n_compras", F.lit(0)).cast("long").alias("n_compras"),
        F.coalesce("valor_compras", A.zero_money()).alias("valor_compras"),
        F.coalesce("n_pix", F.lit(0)).cast("long").alias("n_pix"),
        F.coalesce("valor_pix", A.zero_money()).alias("valor_pix"),
    )


def category_spend_by_state(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Approved purchases by merchant state and category, with the average ticket."""
    tx = A.purchases(A.approved(Layers(spark, root, silver).transactions))
    out = tx.groupBy("estado_estabelecimento", "categoria").agg(
        F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total"))
    return out.withColumn("ticket_medio", (F.col("valor_total") / F.col("n")).cast("double"))


def merchant_totals(tx: DataFrame, by: list[str]) -> DataFrame:
    """Approved purchases per normalized merchant (trimmed, lower case, NFC).

    Totals are first taken per raw merchant text, so the normalizing helper runs
    once per distinct spelling instead of once per purchase.
    """
    raw = (A.purchases(A.approved(tx)).where(F.col("estabelecimento").isNotNull())
           .groupBy(*by, "estabelecimento")
           .agg(F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total")))
    norm = raw.withColumn("estabelecimento", fx.normalize_text("estabelecimento"))
    return norm.groupBy(*by, "estabelecimento").agg(
        F.sum("n").cast("long").alias("n"), A.money_sum("valor_total").alias("valor_total"))


def top_merchants_by_category(spark: SparkSession, root: str, top: int = 10, silver: str | None = None) -> DataFrame:
    """The ``top`` merchants by approved amount within each category."""
    tx = Layers(spark, root, silver).transactions.where(F.col("categoria").isNotNull())
    totals = merchant_totals(tx, ["categoria"])
    w = Window.partitionBy("categoria").orderBy(F.col("valor_total").desc_nulls_last(), F.col("estabelecimento"))
    ranked = totals.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= top)
    return ranked.select("categoria", F.col("posicao").cast("int"), "estabelecimento", "n", "valor_total")


def installment_mix(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Card purchases by payment mode and number of instalments, every status."""
    tx = A.purchases(Layers(spark, root, silver).transactions)
    return tx.groupBy("modalidade", "parcelas").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == E.APPROVED, 1)).alias("n_aprovadas"),
        A.money_sum(amount).alias("valor_total"))


def card_limit_utilization(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Each card's approved spend against its total limit."""
    ly = Layers(spark, root, silver)
    spend = (A.purchases(A.approved(ly.transactions)).groupBy("id_cartao")
             .agg(A.money_sum(amount).alias("gasto_aprovado")))
    out = ly.cards.select("id_cartao", "limite_total").join(spend, "id_cartao", "left")
    gasto = F.coalesce("gasto_aprovado", A.zero_money())
    util = F.when(F.col("limite_total") != 0, (gasto / F.col("limite_total")).cast("double"))
    return out.select("id_cartao", "limite_total", gasto.alias("gasto_aprovado"), util.alias("utilizacao"))


def pix_key_type_mix(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """PIX transfers per business day and key type, every status."""
    tx = A.transfers(Layers(spark, root, silver).transactions)
    return tx.groupBy("data_processamento", "tipo_chave_pix_destino").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == E.APPROVED, 1)).alias("n_aprovadas"),
        A.money_sum(amount).alias("valor_total"))


def pix_state_flows(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Approved PIX money between the states of sending and receiving customers."""
    ly = Layers(spark, root, silver)
    pairs = (A.transfers(A.approved(ly.transactions)).groupBy("id_conta_origem", "id_conta_destino")
             .agg(F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total")))
    state = (ly.accounts.select("id_conta", "id_cliente")
             .join(ly.customers.select("id_cliente", "estado"), "id_cliente", "left")
             .select("id_conta", "estado"))
    o = state.select(F.col("id_conta").alias("id_conta_origem"), F.col("estado").alias("estado_origem"))
    d = state.select(F.col("id_conta").alias("id_conta_destino"), F.col("estado").alias("estado_destino"))
    flows = pairs.join(o, "id_conta_origem", "left").join(d, "id_conta_destino", "left")
    return flows.groupBy("estado_origem", "estado_destino").agg(
        F.sum("n").cast("long").alias("n"), A.money_sum("valor_total").alias("valor_total"))


def customer_360(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """One profile row per customer: accounts, cards, approved purchases, PIX sent and received."""
    ly = Layers(spark, root, silver)
    per_acct = A.account_metrics(ly.transactions, ly.cards)
    accts = ly.accounts.select("id_conta", "id_cliente").where(F.col("id_cliente").isNotNull())
    joined = accts.join(per_acct, "id_conta", "left")
    metrics = ["n_cartoes", "n_compras", "valor_compras", "n_pix_enviados", "valor_pix_enviado",
               "n_pix_recebidos", "valor_pix_recebido"]
    per_cust = joined.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("n_contas"),
        *[(A.money_sum(m) if m.startswith("valor") else F.sum(m).cast("long")).alias(m) for m in metrics])
    out = ly.customers.select("id_cliente").join(per_cust, "id_cliente", "left")
    cols = [F.coalesce("n_contas", F.lit(0)).cast("long").alias("n_contas")]
    for m in metrics:
        zero = A.zero_money() if m.startswith("valor") else F.lit(0).cast("long")
        cols.append(F.coalesce(m, zero).alias(m))
    return out.select("id_cliente", *cols)


def decline_rate_by_brand(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Share of declined purchases per card brand and purchase mode."""
    ly = Layers(spark, root, silver)
    per_card = (A.purchases(ly.transactions).groupBy("id_cartao", "modalidade")
                .agg(F.count("status").alias("n"),
                     F.count(F.when(F.col("status") == E.DECLINED, 1)).alias("n_recusadas")))
    brands = ly.cards.select("id_cartao", "bandeira")
    out = (per_card.join(brands, "id_cartao", "left").groupBy("bandeira", "modalidade")
           .agg(F.sum("n").cast("long").alias("n"), F.sum("n_recusadas").cast("long").alias("n_recusadas")))
    return out.withColumn("taxa_recusa", F.when(F.col("n") > 0, F.col("n_recusadas") / F.col("n")).cast("double"))


def hourly_activity_profile(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Transactions and amount by channel and hour of day (local time as sent)."""
    tx = Layers(spark, root, silver).transactions
    return (tx.groupBy(fx.channel().alias("canal"), F.hour(F.col(TS)).alias("hora"))
            .agg(F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total")))


def overdraft_exposure(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Accounts and overdraft limits by account type and status."""
    acc = Layers(spark, root, silver).accounts
    return acc.groupBy("tipo_conta", "status").agg(
        F.count(F.lit(1)).alias("n_contas"),
        F.count(F.when(F.col("cheque_especial_status") == 1, 1)).alias("n_com_cheque_especial"),
        F.coalesce(A.money_sum("limite_cheque_especial"), A.zero_money()).alias("limite_total"))


def dormant_accounts(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Active accounts with no PIX in or out and no card with any purchase."""
    ly = Layers(spark, root, silver)
    tx = ly.transactions
    pix = A.transfers(tx)
    touched = (pix.select(F.col("id_conta_origem").alias("id_conta"))
               .unionByName(pix.select(F.col("id_conta_destino").alias("id_conta"))))
    used_cards = A.purchases(tx).select("id_cartao").distinct()
    card_accts = ly.cards.select("id_cartao", "id_conta").join(used_cards, "id_cartao").select("id_conta")
    busy = touched.unionByName(card_accts).where(F.col("id_conta").isNotNull()).distinct()
    active = ly.accounts.where(F.col("status") == E.ACTIVE).select("id_conta", "id_cliente", "data_abertura")
    return active.join(busy, "id_conta", "left_anti")


def card_purchase_bursts(spark: SparkSession, root: str, threshold: int = 5, silver: str | None = None) -> DataFrame:
    """Card and clock hour with at least ``threshold`` purchases (every status)."""
    tx = A.purchases(Layers(spark, root, silver).transactions).where(F.col(TS).isNotNull())
    out = tx.groupBy("id_cartao", F.date_trunc("hour", F.col(TS)).cast("timestamp_ntz").alias("inicio")).agg(
        F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total"),
        F.count(F.when(F.col("status") == E.DECLINED, 1)).alias("n_recusadas"))
    return out.where(F.col("n") >= threshold)


def account_daily_net_flow(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Approved PIX received, sent and net per account and day."""
    pix = A.transfers(A.approved(Layers(spark, root, silver).transactions)).where(F.col(TS).isNotNull())
    day = F.to_date(F.col(TS)).alias("data")
    zero = F.lit(0).cast(fx.MONEY)
    legs = (pix.select(F.col("id_conta_destino").alias("id_conta"), day, F.col(amount).alias("entrada"),
                       zero.alias("saida"))
            .unionByName(pix.select(F.col("id_conta_origem").alias("id_conta"), day, zero.alias("entrada"),
                                    F.col(amount).alias("saida"))))
    out = legs.where(F.col("id_conta").isNotNull()).groupBy("id_conta", "data").agg(
        F.coalesce(A.money_sum("entrada"), A.zero_money()).alias("entrada"),
        F.coalesce(A.money_sum("saida"), A.zero_money()).alias("saida"))
    return out.withColumn("liquido", (F.col("entrada") - F.col("saida")).cast("decimal(28,4)"))


def repeat_payee_pairs(spark: SparkSession, root: str, min_transfers: int = 3, silver: str | None = None) -> DataFrame:
    """Sender-receiver pairs with at least ``min_transfers`` approved transfers."""
    pix = A.transfers(A.approved(Layers(spark, root, silver).transactions))
    pairs = pix.where(F.col("id_conta_origem").isNotNull() & F.col("id_conta_destino").isNotNull())
    out = pairs.groupBy("id_conta_origem", "id_conta_destino").agg(
        F.count(F.lit(1)).alias("n"), A.money_sum(amount).alias("valor_total"),
        F.min(F.col(TS)).alias("primeira"), F.max(F.col(TS)).alias("ultima"))
    return out.where(F.col("n") >= min_transfers)


def _customer_activity(ly: Layers) -> DataFrame:
    """Per customer id: approved purchase amount and whether they bought or sent PIX."""
    per_acct = A.account_metrics(ly.transactions, ly.cards)
    accts = ly.accounts.select("id_conta", "id_cliente").where(F.col("id_cliente").isNotNull())
    return (accts.join(per_acct, "id_conta").groupBy("id_cliente")
            .agg(A.money_sum("valor_compras").alias("valor_compras"),
                 (F.sum("n_compras") + F.sum("n_pix_enviados")).alias("n_atividade")))


def new_customer_cohorts(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Customers per registration month, how many transacted and their approved spend."""
    ly = Layers(spark, root, silver)
    act = _customer_activity(ly)
    cust = ly.customers.select("id_cliente", F.date_format("data_cadastro", "yyyy-MM").alias("coorte"))
    j = cust.join(act, "id_cliente", "left")
    return j.groupBy("coorte").agg(
        F.count(F.lit(1)).alias("n_clientes"),
        F.count(F.when(F.col("n_atividade") > 0, 1)).alias("n_ativos"),
        F.coalesce(A.money_sum("valor_compras"), A.zero_money()).alias("valor_compras"))


AGE_BANDS = ((None, 18, "<18"), (18, 25, "18-24"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+"))


def customer_age_band_spend(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 2),
                            silver: str | None = None) -> DataFrame:
    """Approved card spend by customer age band, with ages in whole years on ``as_of``."""
    ly = Layers(spark, root, silver)
    age = fx.age_in_years("data_nascimento", F.lit(as_of).cast("date"))
    band = None
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    act = _customer_activity(ly)
    cust = ly.customers.select("id_cliente", band.alias("faixa"))
    j = cust.join(act, "id_cliente", "left")
    return j.groupBy("faixa").agg(
        F.count(F.lit(1)).alias("n_clientes"),
        F.coalesce(A.money_sum("valor_compras"), A.zero_money()).alias("valor_compras"))
