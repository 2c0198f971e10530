"""Jobs over a bank of three customers, with results worked out by hand.

All records are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.functions import scalar as fx
from lakebank.plans import  silver
from lakebank.plans.silver import SilverStore, refresh

T1, T2 = dt.datetime(2026, 11, 3, 0, 2), dt.datetime(2026, 11, 13, 0, 2)
UUID = "0123abcd-0123-0123-0123-0123456789ab"


def customer(key, name, cpf, born, email, state, since):
    return [key, name, cpf, born, email, "(11) 91234-5678", "Centro", state, "01234-567", since, 700]


def account(key, owner, kind, status):
    return [key, owner, "0042", "123456-7", kind, 10.0, 500, "2025-01-01", status]


def card(key, account, brand, status):
    return [key, account, brand, "0007", 1000, 900.0, "12/2030", status, "crédito", "2025-02-01"]


def pix(key, source, target, amount, alias, kind, status, at):
    return [key, source, target, amount, alias, kind, None, status, at, at[:10]]


def purchase(key, card, amount, parts, part, shop, label, state, status, at):
    return [key, card, amount, parts, part, shop, label, "Centro", state, "crédito", status, at, at[:10]]


ANA = customer("CLI1", "Ana", "111.111.111-11", "1990-12-02", "a@x", "SP", "2024-01-05")
BIA = customer("CLI2", "Bia", "222.222.222-22", "2008-12-03", "b@x", "RJ", "2024-02-10")
DECLINED = purchase("C2", "K1", 20.0, 1, 20.0, "Padaria", "alimentação", "SP", "recusada", "2026-11-02T09:40:00")
# Fields, file and load time of each record.
RECORDS = {
    E.CUSTOMERS: [(ANA, "f1", T1), (BIA, "f1", T1), (ANA[:4] + ["new@x"] + ANA[5:], "f2", T2),
                  (customer("CLI3", "Caio", "333.333.333-33", None, None, "SP", "2024-02-20"), "f2", T2)],
    E.ACCOUNTS: [(account("A1", "CLI1", "corrente", "ativa"), "f1", T1), (account("A2", "CLI2", "poupança", "ativa"), "f1", T1),
                 (account("A3", "CLI9", "salário", "inativa"), "f1", T1), (account("A4", "CLI1", "corrente", "ativa"), "f1", T1)],
    E.CARDS: [(card("K1", "A1", "Visa", "ativo"), "f1", T1), (card("K2", "A2", "Elo", "bloqueado"), "f1", T1)],
    E.PIX: [(pix("P1", "A1", "A2", 100.0, "222.222.222-22", "CPF", "aprovada", "2026-11-02T10:00:00"), "f1", T1),
            (pix("P2", "A2", "A1", 50.25, "a@x", "email", "pendente", "2026-11-02T11:00:00"), "f1", T1),
            (pix("P2", "A2", "A1", 50.25, "a@x", "email", "aprovada", "2026-11-02T11:00:00"), "f2", T2),
            (pix("P3", "A1", "A3", 10.0, UUID, "aleatoria", "aprovada", "2026-11-04T12:00:00"), "f2", T2)],
    E.CARD_TX: [(purchase("C1", "K1", 30.0, 3, 10.0, " Padaria", "alimentação", "SP", "aprovada", "2026-11-02T09:15:00"), "f1", T1),
                (DECLINED, "f1", T1), (DECLINED, "f1", T1),
                (purchase("C3", "K9", 7.0, 2, 3.4, "HOTEL", "viagem", "RJ", "aprovada", "2026-11-05T00:00:00"), "f2", T2)],
}
DAY = lambda n: dt.date(2026, 11, n)


@pytest.fixture(scope="module")
def bank(spark):
    root = tempfile.mkdtemp(prefix="lakebank-test-")
    for e, records in RECORDS.items():
        rows = [[*fields, file, at, f"{e}_bank_crm"] for fields, file, at in records]
        spark.createDataFrame(rows, E.SPECS[e].bronze_schema()).write.parquet(f"{root}/{e}.parquet")
    return root


def test_refresh_waits_for_every_entity(spark, bank, scratch):
    frames = {e: spark.read.parquet(f"{bank}/{e}.parquet") for e in E.ENTITIES}
    store = SilverStore(spark, scratch)
    assert not refresh(store, frames | {E.CARDS: frames[E.CARDS].where("false")})
    assert not store.exists()
    assert refresh(store, frames) and refresh(store, frames)
    assert {tuple(r) for r in store.counts().collect()} == {
        ("clientes_cadastrados", 3), ("contas_clientes", 4), ("cartoes_cred_debt", 2), ("transacoes_cred_debt_pix", 6)}


def test_pix_key_of_each_kind(spark):
    rows = spark.createDataFrame([("CPF", "1", "e", "9"), ("email", "1", "e", "9"), ("telefone", "1", "e", "9"),
                                  ("aleatoria", "1", "e", "9"), ("email", "1", None, "9"), (None, "1", "e", "9")],
                                 "kind string, cpf string, email string, phone string")
    got = rows.select(fx.resolve_pix_key("kind", "cpf", "email", "phone", F.lit("random"))).collect()
    assert [r[0] for r in got] == ["1", "e", "9", "random", "random", "random"]
