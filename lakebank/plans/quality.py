"""Data-quality reports over bronze and silver: repetition, re-sent statuses,
snapshot changes, label codes, arrival lag, instalments and PIX keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.functions import scalar as fx
from lakebank.operators import analytics as A
from lakebank.operators import conform as C
from lakebank.operators import merge as M
from lakebank.plans.common import Layers


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct keys and null keys of each bronze table.

    Each table is grouped once by all of its columns (partial aggregation
    collapses repeats map-side); the small grouped result gives every count.
    """
    ly = Layers(spark, root)
    parts = []
    for e in E.ENTITIES:
        df = ly.bronze(e)
        key = df.columns[0]
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(
            F.sum("_n").alias("n_linhas"), F.count(F.lit(1)).alias("n_distintas"),
            F.count_distinct(key).alias("n_chaves"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("n_chaves_nulas"),
        ).select(F.lit(e).alias("entidade"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("n_linhas", "n_distintas", "n_chaves", "n_chaves_nulas")]))
    out = _stack(parts)
    return out.withColumn("n_linhas_repetidas", F.col("n_linhas") - F.col("n_distintas"))


def status_resend_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions received with two or more different statuses: first and last status."""
    ly = Layers(spark, root)
    cols = ["id_transacao", "status", E.INGESTED_AT, E.FILENAME]
    rows = ly.bronze(E.PIX).select(*cols).unionByName(ly.bronze(E.CARD_TX).select(*cols))
    rows = rows.where(F.col("id_transacao").isNotNull())
    per_id = rows.groupBy("id_transacao").agg(
        F.count(F.lit(1)).alias("n_versoes"),
        (F.count_distinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("n_status"),
        F.min(F.struct(E.INGESTED_AT, E.FILENAME, "status")).alias("primeiro"),
        F.max(F.struct(E.INGESTED_AT, E.FILENAME)).alias("ultimo_pos"),
    ).where(F.col("n_status") >= 2)
    last = (rows.join(per_id.select("id_transacao", "ultimo_pos"), "id_transacao")
            .where((F.col(E.INGESTED_AT) == F.col("ultimo_pos")[E.INGESTED_AT])
                   & (F.col(E.FILENAME) == F.col("ultimo_pos")[E.FILENAME]))
            .groupBy("id_transacao").agg(F.min(F.struct(F.col("status"))).alias("ultimo")))
    return per_id.join(last, "id_transacao").select(
        "id_transacao", "n_versoes",
        F.col("primeiro.status").alias("status_primeiro"), F.col(f"primeiro.{E.FILENAME}").alias("filename_primeiro"),
        F.col("ultimo.status").alias("status_ultimo"), F.col(f"ultimo_pos.{E.FILENAME}").alias("filename_ultimo"))


def master_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per master entity and load date: keys new, changed, unchanged and missing.

    The state before a load is, per key, the version of the latest earlier load
    holding it, so one ``lag`` over each key's few load versions replaces a
    replay of every earlier load.
    """
    ly = Layers(spark, root)
    parts = []
    for e in E.MASTERS:
        spec = E.SPECS[e]
        df = (ly.bronze(e).where(F.col(spec.key).isNotNull())
              .withColumn("data_carga", F.to_date(E.INGESTED_AT)))
        # The version of each key within each load: latest by the silver rule.
        ver = M.pick_version(df.withColumn("_k", F.struct(spec.key, "data_carga")), "_k",
                             [E.INGESTED_AT, E.FILENAME], spec.field_names, keep="last")
        ver = ver.select(spec.key, "data_carga", F.to_json(F.struct(*spec.field_names)).alias("_fields"))
        w = Window.partitionBy(spec.key).orderBy("data_carga")
        ver = ver.withColumn("_prev", F.lag("_fields").over(w)).withColumn("_seen", F.lag("data_carga").over(w))
        per_load = ver.groupBy("data_carga").agg(
            F.count(F.lit(1)).alias("n_chaves"),
            F.count(F.when(F.col("_seen").isNull(), 1)).alias("n_novas"),
            F.count(F.when(F.col("_seen").isNotNull() & (F.col("_prev") != F.col("_fields")), 1)).alias("n_alteradas"))
        # Loads of one entity are few (one per night); this window runs over them, not over rows.
        loads = Window.orderBy("data_carga").rowsBetween(Window.unboundedPreceding, -1)
        per_load = per_load.withColumn("_antes", F.coalesce(F.sum("n_novas").over(loads), F.lit(0)))
        parts.append(per_load.select(
            F.lit(e).alias("entidade"), "data_carga", "n_chaves", "n_novas", "n_alteradas",
            (F.col("n_chaves") - F.col("n_novas") - F.col("n_alteradas")).alias("n_iguais"),
            (F.col("_antes") - (F.col("n_chaves") - F.col("n_novas"))).cast("long").alias("n_ausentes")))
    return _stack(parts)


def label_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every label sent in a coded column, its row count and its code (null if unknown)."""
    ly = Layers(spark, root)
    parts = []
    for e, coded in E.CODED_COLUMNS.items():
        df = ly.bronze(e)
        for col, codes in coded:
            g = df.groupBy(F.col(col).alias("rotulo")).agg(F.count(F.lit(1)).alias("n_linhas"))
            parts.append(g.select(F.lit(e).alias("entidade"), F.lit(col).alias("coluna"), "rotulo",
                                  fx.encode_category("rotulo", codes, "smallint").alias("codigo"), "n_linhas"))
    return _stack(parts)


def ingestion_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per channel and delay in days from business date to load date."""
    ly = Layers(spark, root)
    parts = []
    for e, canal in ((E.PIX, E.CHANNEL_PIX), (E.CARD_TX, E.CHANNEL_CARD)):
        df = ly.bronze(e)
        lag = F.datediff(F.to_date(E.INGESTED_AT), fx.parse_temporal("data_processamento", "date"))
        parts.append(df.select(F.lit(canal).alias("canal"), lag.cast("int").alias("atraso_dias"), "id_transacao"))
    return _stack(parts).groupBy("canal", "atraso_dias").agg(
        F.count(F.lit(1)).alias("n_linhas"), F.count_distinct("id_transacao").alias("n_ids"))


def installment_recheck(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Card purchases whose received instalment differs from total / instalments."""
    tx = A.purchases(Layers(spark, root, silver).transactions)
    calc = fx.installment_amount("valor_total_transacao", "parcelas")
    out = tx.where((F.col("parcelas") > 0) & F.col("valor_total_transacao").isNotNull()
                   & F.col("valor_parcela").isNotNull())
    out = out.withColumn("valor_parcela_calculado", calc).where(F.col("valor_parcela") != F.col("valor_parcela_calculado"))
    return out.select("id_transacao", "valor_total_transacao", "parcelas", "valor_parcela", "valor_parcela_calculado",
                      (F.col("valor_parcela") - F.col("valor_parcela_calculado")).cast(fx.MONEY).alias("diferenca"))


def pix_key_consistency(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Whether each PIX key matches the payee's registered tax id, email or phone.

    Transfers are first counted per (key type, key, destination), so a popular
    payee account joins once per distinct key instead of once per transfer.
    """
    ly = Layers(spark, root, silver)
    pix = A.transfers(ly.transactions)
    keys = pix.groupBy("tipo_chave_pix_destino", "chave_pix_destino", "id_conta_destino").agg(
        F.count(F.lit(1)).alias("n"))
    payees = (ly.accounts.select(F.col("id_conta").alias("id_conta_destino"), "id_cliente")
              .join(ly.customers.select("id_cliente", "cpf", "email", "telefone"), "id_cliente"))
    j = keys.join(payees, "id_conta_destino", "left")
    kind, key = F.col("tipo_chave_pix_destino"), F.col("chave_pix_destino")
    has_payee = F.col("id_cliente").isNotNull()
    ok = (F.when(kind == "aleatoria", fx.is_uuid_shape(key))
          .when(~has_payee, F.lit(False))
          .when(kind == "CPF", F.coalesce(key == F.col("cpf"), F.lit(False)))
          .when(kind == "email", F.coalesce(key == F.col("email"), F.lit(False)))
          .when(kind == "telefone", F.coalesce(fx.digits_only(key) == F.col("telefone"), F.lit(False)))
          .otherwise(F.lit(False)))
    return j.groupBy("tipo_chave_pix_destino").agg(
        F.sum("n").cast("long").alias("n"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("long").alias("n_consistentes"),
        F.coalesce(F.sum(F.when(~has_payee, F.col("n"))), F.lit(0)).cast("long").alias("n_sem_pagador"))


def source_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every received record, per source file.

    Each bronze row counts once: as the version that silver holds of its key, as
    one replaced by another file's version, as a repetition within its file, or
    as a row without a key.  Rejected rows are counted apart.
    """
    ly, parts = Layers(spark, root), []
    for e in E.ENTITIES:
        rows, key = ly.bronze(e), E.SPECS[e].key
        # Masters hold the latest version of a key, transactions the first.
        pick = F.max if e in E.MASTERS else F.min
        files = rows.groupBy(key, E.FILENAME).agg(F.count(F.lit(1)).alias("n"), pick(E.INGESTED_AT).alias("at"))
        held = files.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(pick(F.struct("at", E.FILENAME))[E.FILENAME].alias("held"))
        known, current = F.col(key).isNotNull(), F.col(E.FILENAME) == F.col("held")
        total = lambda value: F.sum(F.coalesce(value, F.lit(0)).cast("long"))
        counted = files.join(held, files[key] == held["_key"], "left").groupBy(E.FILENAME).agg(
            F.sum("n").alias("n_registros"), F.count_if(known & current).alias("n_vigentes"), F.count_if(known & ~current).alias("n_preteridos"),
            total(F.when(known, F.col("n") - 1)).alias("n_repetidos"), total(F.when(~known, F.col("n"))).alias("n_sem_chave"))
        if e in E.MASTERS:
            rejected = C.split_rejects(rows, e, key)[1]
        else:
            both = {t: rows if t == e else ly.bronze(t).where("false") for t in E.TRANSACTIONS}
            rejected = C.split_rejects(C.unify_transactions(both[E.CARD_TX], both[E.PIX]), "transacoes", key)[1]
        rejected = rejected.groupBy(E.FILENAME).agg(F.count(F.lit(1)).alias("n_rejeitados"))
        parts.append(counted.join(rejected, E.FILENAME, "left").select(
            F.lit(e).alias("entidade"), E.FILENAME, "n_registros", "n_vigentes", "n_preteridos", "n_repetidos", "n_sem_chave",
            F.coalesce("n_rejeitados", F.lit(0)).cast("long").alias("n_rejeitados")))
    return reduce(DataFrame.unionByName, parts)
