"""Shared inputs of the jobs: bronze tables under a root folder and the silver
layer computed from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakebank import entities as E
from lakebank.operators import silver as SV
from lakebank.sources.parts import PartedTables
from lakebank.sources.tables import read_layer

LANDING_TABLE = "arquivos_landing"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def bronze(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The bronze table of ``entity``; a missing table is empty."""
    return read_layer(spark, table_path(root, entity), E.SPECS[entity].bronze_schema())


def landing_table(spark: SparkSession, root: str) -> DataFrame:
    """Landing files kept as rows (caminho, modificado_em, tamanho_bytes, conteudo)."""
    return spark.read.parquet(table_path(root, LANDING_TABLE))


@dataclass
class Layers:
    """Bronze tables of one root and their silver tables (lazy).

    Silver is read from the folder ``silver`` where one is given, as a silver
    refresh leaves it, and is else derived from all bronze history.
    """

    spark: SparkSession
    root: str
    silver: str | None = None

    def _stored(self, name: str) -> DataFrame:
        return PartedTables(self.spark, self.silver, {name: SV.silver_schema(self.spark, name)}).read(name)

    def _master(self, entity: str) -> DataFrame:
        return SV.silver_master(self.bronze(entity), entity) if self.silver is None else self._stored(E.SILVER_TABLE[entity])

    def bronze(self, entity: str) -> DataFrame:
        return bronze(self.spark, self.root, entity)

    @cached_property
    def customers(self) -> DataFrame:
        return self._master(E.CUSTOMERS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._master(E.ACCOUNTS)

    @cached_property
    def cards(self) -> DataFrame:
        return self._master(E.CARDS)

    @cached_property
    def transactions(self) -> DataFrame:
        if self.silver is not None:
            return self._stored("transacoes_cred_debt_pix")
        return SV.silver_transactions(self.bronze(E.PIX), self.bronze(E.CARD_TX))
