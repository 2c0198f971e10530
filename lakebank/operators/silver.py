"""Silver tables computed from bronze history.

Masters keep the latest loaded version of each key (type-1, whole row);
transactions keep the first loaded version of each id.  Versions order by load
time, then source file, then the landing fields as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakebank import entities as E
from lakebank.operators import conform as C
from lakebank.operators import merge as M

LOAD_ORDER = (E.INGESTED_AT, E.FILENAME)


def latest_master(bronze: DataFrame, entity: str) -> DataFrame:
    """The latest loaded bronze row of each non-null key of a master entity."""
    spec = E.SPECS[entity]
    return M.latest_per_key(bronze, spec.key, LOAD_ORDER, spec.field_names)


def silver_master(bronze: DataFrame, entity: str) -> DataFrame:
    """One typed silver row per key of a master entity."""
    return C.CONFORMERS[entity](latest_master(bronze, entity))


def first_transactions(pix: DataFrame, card: DataFrame) -> DataFrame:
    """The first loaded bronze version of each transaction id, unified over both channels."""
    p = M.first_per_key(pix, "id_transacao", LOAD_ORDER, E.SPECS[E.PIX].field_names)
    c = M.first_per_key(card, "id_transacao", LOAD_ORDER, E.SPECS[E.CARD_TX].field_names)
    return C.unify_transactions(c, p)


def silver_transactions(pix: DataFrame, card: DataFrame) -> DataFrame:
    """One typed silver row per transaction id, its first loaded version."""
    return C.conform_transactions(first_transactions(pix, card))


def count_transactions(pix: DataFrame, card: DataFrame) -> dict[str, int]:
    """How many rows of :func:`silver_transactions` lack a card (under ``transacoes_pix``) or name one (``transacoes_cartao``).

    The card is the first field after the id by which versions are ordered, so
    the other fields can't change the counts and aren't read.
    """
    first = M.first_per_key(card.select("id_transacao", "id_cartao", *LOAD_ORDER), "id_transacao", LOAD_ORDER, ["id_cartao"])
    n = first.agg(F.count(F.lit(1)).alias("n"), F.count("id_cartao").alias("com_cartao")).first()
    transfers = pix.where(F.col("id_transacao").isNotNull()).select("id_transacao").distinct().count()
    return {E.PIX: transfers + n["n"] - n["com_cartao"], E.CARD_TX: n["com_cartao"]}


_schemas: dict[str, T.StructType] = {}


def silver_schema(spark: SparkSession, table: str) -> T.StructType:
    """The schema of a silver table, derived once from the typing rules."""
    if table not in _schemas:
        _schemas[table] = _derive_schema(spark, table)
    return _schemas[table]


def _derive_schema(spark: SparkSession, table: str) -> T.StructType:
    empty = {e: spark.createDataFrame([], E.SPECS[e].bronze_schema()) for e in E.ENTITIES}
    if table == "clientes_cadastrados":
        return C.conform_customers(empty[E.CUSTOMERS]).schema
    if table == "contas_clientes":
        return C.conform_accounts(empty[E.ACCOUNTS]).schema
    if table == "cartoes_cred_debt":
        return C.conform_cards(empty[E.CARDS]).schema
    if table == "transacoes_cred_debt_pix":
        return C.conform_transactions(C.unify_transactions(empty[E.CARD_TX], empty[E.PIX])).schema
    raise ValueError(table)
