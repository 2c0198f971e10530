"""Silver jobs: typing, rejects, the four merges and the gated refresh."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.operators import bronze as B
from lakebank.operators import conform as C
from lakebank.operators import merge as M
from lakebank.operators import silver as SV
from lakebank.plans.common import Layers, bronze
from lakebank.session import run_dir
from lakebank.sources.parts import GROUP, Change, PartedTables


def conform_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze customer row typed into the silver layout (no deduplication)."""
    return C.conform_customers(bronze(spark, root, E.CUSTOMERS))


def conform_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze account row typed into the silver layout (no deduplication)."""
    return C.conform_accounts(bronze(spark, root, E.ACCOUNTS))


def conform_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze card row typed into the silver layout (no deduplication)."""
    return C.conform_cards(bronze(spark, root, E.CARDS))


def unify_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Both bronze transaction tables stacked in one 18-column shape, raw values."""
    return C.unify_transactions(bronze(spark, root, E.CARD_TX), bronze(spark, root, E.PIX))


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze transaction row typed into the 19 silver columns (no deduplication)."""
    return C.conform_transactions(
        C.unify_transactions(bronze(spark, root, E.CARD_TX), bronze(spark, root, E.PIX)))


def _rejects(spark: SparkSession, df: DataFrame, entity: str, key: str, out: str | None) -> DataFrame:
    _, rejected = C.split_rejects(df, entity, key)
    rejected = rejected.select(E.FILENAME, key, "motivos")
    path = out or run_dir(spark, f"rejeitados_{entity}")
    rejected.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def reject_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer rows with a null key or a value that fails typing, with reasons."""
    return _rejects(spark, bronze(spark, root, E.CUSTOMERS), E.CUSTOMERS, "id_cliente", out)


def reject_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Account rows with a null key, unknown label or failed typing, with reasons."""
    return _rejects(spark, bronze(spark, root, E.ACCOUNTS), E.ACCOUNTS, "id_conta", out)


def reject_cards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Card rows with a null key, unknown label or invalid expiry, with reasons."""
    return _rejects(spark, bronze(spark, root, E.CARDS), E.CARDS, "id_cartao", out)


def reject_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transaction rows of both channels with a null id or failed typing, with reasons."""
    unified = C.unify_transactions(bronze(spark, root, E.CARD_TX), bronze(spark, root, E.PIX))
    return _rejects(spark, unified, "transacoes", "id_transacao", out)


TRANSACTIONS = "transacoes_cred_debt_pix"
BUCKETS = 16
# More prefixes of new ids than this are searched as one range.
MOST_RANGES = 400


def day_group(moment: Column) -> Column:
    """The group of a transaction: the day of its time."""
    return F.coalesce(F.concat(F.lit("d"), F.to_date(moment).cast("string")), F.lit("sem_data"))


class SilverStore:
    """The four silver tables under one folder.

    Customers, accounts and cards are dealt to hash buckets, transactions to
    their days, so a merge rewrites only buckets with new keys and adds files
    to the days of new transactions.  A store keeps the number of buckets that
    it was made with; aim at buckets of some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.tables = PartedTables(spark, path, {t: SV.silver_schema(spark, t) for t in E.SILVER_TABLES})

    def exists(self) -> bool:
        return self.tables.exists()

    def ensure_tables(self) -> None:
        """Creates the silver tables without rows; existing tables are untouched."""
        self.tables.create()

    def read(self, table: str, groups: Collection[str] | None = None) -> DataFrame:
        return self.tables.read(table, groups)

    def _grouped(self, table: str) -> Column:
        """The group of a row of ``table``."""
        if table == TRANSACTIONS:
            return day_group(F.col("timestamp_transacao"))
        key = next(E.SPECS[e].key for e in E.MASTERS if E.SILVER_TABLE[e] == table)
        used = next((p.split("/b")[1].split("-")[0] for p in self.tables.parts().get(table, ())), self.buckets)
        return F.concat(F.lit(f"b{used}-"), F.pmod(F.xxhash64(key), F.lit(int(used))))

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        """Gives each group to one task, or to several where adaptive execution finds it large."""
        return self.tables.write(table, rows.withColumn(GROUP, self._grouped(table)).hint("rebalance", F.col(GROUP)))

    def _upserted(self, entity: str, bronze_rows: DataFrame) -> Change:
        table, key = E.SILVER_TABLE[entity], E.SPECS[entity].key
        if not self.tables.parts().get(table):
            return Change(table, self._write(table, SV.silver_master(bronze_rows, entity)))
        touched = [r[0] for r in bronze_rows.where(F.col(key).isNotNull()).select(self._grouped(table)).distinct().collect()]
        if not touched:
            return Change(table, [])
        merged = M.upsert(self.read(table, touched), SV.silver_master(bronze_rows, entity), key, "timestamp_ingestao")
        return Change(table, self._write(table, merged), touched)

    def _inserted(self, pix: DataFrame, card: DataFrame) -> Change:
        """Ids begin with their channel and day, so stored files without an id near new ones of such a prefix are skipped.

        A table without rows has no id to search for, which spares a shuffle of all transactions.
        """
        key = "id_transacao"
        if not self.tables.parts().get(TRANSACTIONS):
            return Change(TRANSACTIONS, self._write(TRANSACTIONS, SV.silver_transactions(pix, card)))
        new = pix.select(key).union(card.select(key)).where(F.col(key).isNotNull())
        ranges = new.groupBy(F.substring(key, 1, 12)).agg(F.min(key), F.max(key)).limit(MOST_RANGES + 1).collect()
        if len(ranges) > MOST_RANGES:
            ranges = new.groupBy(F.lit(0)).agg(F.min(key), F.max(key)).collect()
        if not ranges:
            return Change(TRANSACTIONS, [])
        near = reduce(Column.__or__, [F.col(key).between(least, greatest) for _, least, greatest in ranges])
        known = M.might_match(self.read(TRANSACTIONS).where(near), new, key)
        return Change(TRANSACTIONS, self._write(TRANSACTIONS, M.insert_new(known, SV.silver_transactions(pix, card), key)))

    def upsert_master(self, entity: str, bronze_rows: DataFrame) -> None:
        """Merges a batch of bronze rows into the entity's table (latest version wins)."""
        self.tables.commit([self._upserted(entity, bronze_rows)])

    def insert_transactions(self, pix: DataFrame, card: DataFrame) -> None:
        """Appends transactions whose id is not stored yet (first version of each)."""
        self.tables.commit([self._inserted(pix, card)])

    def merge(self, frames: Mapping[str, DataFrame]) -> None:
        """Merges bronze rows of all entities; readers see all four tables change at once.

        One table is merged after another, so no merge waits for, or shares memory with, that of a larger table.
        """
        masters = [self._upserted(e, frames[e]) for e in E.MASTERS]
        self.tables.commit([*masters, self._inserted(frames[E.PIX], frames[E.CARD_TX])])

    def withdraw(self, withdrawn: Mapping[str, DataFrame], remaining: Mapping[str, DataFrame]) -> None:
        """Brings the tables to what they would be without the ``withdrawn`` bronze rows.

        Keys of those rows get the version that the ``remaining`` rows give, or
        leave if there is none.  Only groups that hold such keys are rewritten.
        """
        def of(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
            return rows.join(keys, keys.columns[0], how)

        changes = []
        for tables in ([E.CUSTOMERS], [E.ACCOUNTS], [E.CARDS], [E.PIX, E.CARD_TX]):
            name, key = E.SILVER_TABLE[tables[0]], E.SPECS[tables[0]].key
            keys = reduce(DataFrame.union, [withdrawn[e].select(key) for e in tables]).where(F.col(key).isNotNull()).distinct()
            again = [of(remaining[e], keys) for e in tables]
            new = SV.silver_transactions(*again) if name == TRANSACTIONS else SV.silver_master(again[0], tables[0])
            old = of(self.read(name), keys)
            touched = [r[0] for r in old.select(self._grouped(name)).union(new.select(self._grouped(name))).distinct().collect()]
            if touched:
                rows = of(self.read(name, touched), keys, "left_anti").select(*new.columns).unionByName(new)
                changes.append(Change(name, self._write(name, rows), touched))
        self.tables.commit(changes)

    def clear(self) -> None:
        """Leaves all tables without rows."""
        self.tables.commit([Change(t, [], {p.split("/")[1] for p in parts}) for t, parts in self.tables.parts().items()])

    def counts(self) -> DataFrame:
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("n_linhas")).select(F.lit(t).alias("tabela"), "n_linhas")
                 for t in E.SILVER_TABLES]
        return reduce(DataFrame.unionByName, parts)


def refresh(store: SilverStore, frames: Mapping[str, DataFrame]) -> bool:
    """Merges bronze ``frames`` into the store when every entity has rows.

    Returns the gate value; when it is false nothing is written.
    """
    gate = B.layer_counts(frames).select("todos_validos").first()
    if not gate or not gate[0]:
        return False
    store.ensure_tables()
    store.merge(frames)
    return True


def _merge_one(spark: SparkSession, root: str, entity: str, out: str | None) -> DataFrame:
    store = SilverStore(spark, out or run_dir(spark, "silver"))
    store.ensure_tables()
    store.upsert_master(entity, bronze(spark, root, entity))
    return store.read(E.SILVER_TABLE[entity])


def silver_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts all customer snapshots into clientes_cadastrados; returns the table."""
    return _merge_one(spark, root, E.CUSTOMERS, out)


def silver_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts all account snapshots into contas_clientes; returns the table."""
    return _merge_one(spark, root, E.ACCOUNTS, out)


def silver_cards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts all card snapshots into cartoes_cred_debt; returns the table."""
    return _merge_one(spark, root, E.CARDS, out)


def silver_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Inserts unseen transactions into transacoes_cred_debt_pix; returns the table."""
    store = SilverStore(spark, out or run_dir(spark, "silver"))
    store.ensure_tables()
    store.insert_transactions(bronze(spark, root, E.PIX), bronze(spark, root, E.CARD_TX))
    return store.read("transacoes_cred_debt_pix")


def bronze_layer_check(spark: SparkSession, root: str) -> DataFrame:
    """Row count per bronze entity and whether all five have rows (the silver gate)."""
    ly = Layers(spark, root)
    return B.layer_counts({e: ly.bronze(e) for e in E.ENTITIES})


def silver_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refreshes the four silver tables from bronze when the gate passes; reports counts."""
    ly = Layers(spark, root)
    store = SilverStore(spark, out or run_dir(spark, "silver"))
    ran = refresh(store, {e: ly.bronze(e) for e in E.ENTITIES})
    return store.counts().withColumn("executado", F.lit(ran))
