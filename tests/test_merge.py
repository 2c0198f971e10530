"""Merge properties: latest wins for masters, first wins for transactions,
idempotent reruns, and batch-by-batch equal to whole history."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakebank import entities as E
from lakebank.operators import merge
from lakebank.operators import silver as SV
from lakebank.operators.merge import might_match
from lakebank.plans.silver import SilverStore
from tests.conftest import as_bag

T1, T2, T3 = (dt.datetime(2026, 11, d, 0, 2) for d in (3, 13, 23))


def customer(key, email, city, ts, fname):
    # A made-up customer record: placeholder tax id, email and phone.
    return [key, "Ana", "000.000.000-00", "1990-01-01", email, "(11) 91234-5678", city, "SP", "01234-567",
            "2024-01-01", 700, fname, ts, "clientes_bank_crm"]


def bronze(spark, entity, rows):
    return spark.createDataFrame(rows, E.SPECS[entity].bronze_schema())


def test_master_upsert_properties(spark, scratch):
    b1 = [customer("CLI1", "a@x", "Rio", T1, "f1"), customer("CLI2", "b@x", "Rio", T1, "f1"),
          customer(None, "n@x", "Rio", T1, "f1")]
    # The second snapshot nulls an email, drops CLI2 and holds two versions of CLI1.
    b2 = [customer("CLI1", None, "Lima", T2, "f2a"), customer("CLI1", "z@x", "Zeta", T2, "f2b"),
          customer("CLI3", "c@x", "Rio", T2, "f2a")]
    step = SilverStore(spark, scratch + "/step")
    step.ensure_tables()
    step.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, b1))
    step.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, b2))
    whole = SilverStore(spark, scratch + "/whole")
    whole.ensure_tables()
    whole.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, b1 + b2))
    a = step.read("clientes_cadastrados").collect()
    assert as_bag(a) == as_bag(whole.read("clientes_cadastrados").collect())
    rows = {r["id_cliente"]: r for r in a}
    assert set(rows) == {"CLI1", "CLI2", "CLI3"}
    assert rows["CLI1"]["cidade"] == "Zeta"  # the later file of the same load wins
    assert rows["CLI2"]["email"] == "b@x"  # absent from the later snapshot: kept
    whole.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, b1 + b2))
    assert as_bag(whole.read("clientes_cadastrados").collect()) == as_bag(a)


def test_null_in_latest_snapshot_overwrites(spark, scratch):
    store = SilverStore(spark, scratch)
    store.ensure_tables()
    store.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, [customer("CLI1", "a@x", "Rio", T1, "f1")]))
    store.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, [customer("CLI1", None, "Rio", T2, "f2")]))
    assert store.read("clientes_cadastrados").first()["email"] is None


def pix(key, status, ts, fname, day="2026-11-02"):
    return [key, "CONTA1", "CONTA2", 10.0, "k", "CPF", None, status, f"{day}T10:00:00", day, fname, ts, "o"]


def test_transactions_insert_only(spark, scratch):
    empty_card = bronze(spark, E.CARD_TX, [])
    store = SilverStore(spark, scratch)
    store.ensure_tables()
    store.insert_transactions(bronze(spark, E.PIX, [pix("PIX1", "pendente", T1, "f1"), pix(None, "aprovada", T1, "f1")]),
                              empty_card)
    # Re-sent with a new status, a replayed batch, and a transfer thirty days late.
    late = pix("PIX2", "aprovada", T3, "f3", day="2026-10-20")
    for _ in range(2):
        store.insert_transactions(bronze(spark, E.PIX, [pix("PIX1", "aprovada", T2, "f2"), late]), empty_card)
    rows = {r["id_transacao"]: r for r in store.read("transacoes_cred_debt_pix").collect()}
    assert set(rows) == {"PIX1", "PIX2"}
    assert rows["PIX1"]["status"] == 3
    assert rows["PIX2"]["data_processamento"] == dt.date(2026, 10, 20)


def test_first_load_searches_no_stored_rows(spark, scratch, monkeypatch):
    store = SilverStore(spark, scratch)
    store.ensure_tables()
    with monkeypatch.context() as first:
        for search in ("might_match", "insert_new", "upsert"):
            first.setattr(merge, search, lambda *args: 1 / 0)
        store.insert_transactions(bronze(spark, E.PIX, [pix("PIX1", "pendente", T1, "f1"), pix("PIX1", "aprovada", T2, "f2"),
                                                        pix(None, "aprovada", T1, "f1")]), bronze(spark, E.CARD_TX, []))
        store.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, [customer("CLI1", "a@x", "Rio", T1, "f1"),
                                                                     customer("CLI1", "b@x", "Rio", T2, "f2")]))
    assert [(r["id_transacao"], r["status"]) for r in store.read("transacoes_cred_debt_pix").collect()] == [("PIX1", 3)]
    assert [r["email"] for r in store.read("clientes_cadastrados").collect()] == ["b@x"]


def purchase(key, card, ts, fname):
    return [key, card, 10.0, 1, 10.0, "Loja", "saude", "Rio", "SP", "débito", "aprovada", "2026-11-02T10:00:00", "2026-11-02", fname, ts, "o"]


def test_transactions_are_counted_as_silver_holds_them(spark):
    cards = bronze(spark, E.CARD_TX, [
        purchase("A", "CARD1", T1, "f1"), purchase("A", None, T2, "f2"), purchase("B", None, T1, "f1"), purchase("B", "CARD1", T1, "f2"),
        purchase("C", "CARD1", T1, "f1"), purchase("C", None, T1, "f1"), purchase(None, "CARD1", T1, "f1"), purchase("D", "CARD2", T2, "f2")])
    transfers = bronze(spark, E.PIX, [pix("A", "aprovada", T1, "f1"), pix("A", "aprovada", T2, "f1"), pix(None, "aprovada", T1, "f1")])
    stored = SV.silver_transactions(transfers, cards)
    assert SV.count_transactions(transfers, cards) == {
        E.PIX: stored.where("id_cartao IS NULL").count(), E.CARD_TX: stored.where("id_cartao IS NOT NULL").count()} == {E.PIX: 3, E.CARD_TX: 2}
    assert set(SV.count_transactions(transfers.limit(0), cards.limit(0)).values()) == {0}


def test_tables_are_merged_one_after_another_and_change_together(spark, scratch, monkeypatch):
    store = SilverStore(spark, scratch)
    store.ensure_tables()
    frames = {e: bronze(spark, e, []) for e in E.ENTITIES} | {
        E.CUSTOMERS: bronze(spark, E.CUSTOMERS, [customer("CLI1", "a@x", "Rio", T1, "f1")]), E.PIX: bronze(spark, E.PIX, [pix("PIX1", "aprovada", T1, "f1")])}
    steps, write = [], store.tables.write

    def noted(table, rows):
        steps.append(("begins", table))
        parts = write(table, rows)
        steps.append(("ends", table))
        assert store.read("clientes_cadastrados").isEmpty()
        return parts

    monkeypatch.setattr(store.tables, "write", noted)
    store.merge(frames)
    assert steps == [(what, table) for table in dict.fromkeys(t for _, t in steps) for what in ("begins", "ends")]
    assert {t for _, t in steps} == set(E.SILVER_TABLES)
    assert store.read("clientes_cadastrados").count() == store.read("transacoes_cred_debt_pix").count() == 1


def folders(path):
    return {(v, g) for v in os.listdir(path) for g in os.listdir(f"{path}/{v}") if g.startswith("balde=") and g != "balde=vazio"}


def test_own_replaced_parts_are_removed(spark, scratch):
    store = SilverStore(spark, scratch, buckets=1)
    store.ensure_tables()
    for i in range(4):
        store.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, [customer(f"CLI{i}", "a@x", "Rio", T1, "f1")]))
    assert len(os.listdir(scratch + "/clientes_cadastrados")) == 3 and len(folders(scratch + "/clientes_cadastrados")) == 2
    assert store.read("clientes_cadastrados").count() == 4
    # A new store object leaves what others wrote.
    SilverStore(spark, scratch).upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, [customer("CLI9", "a@x", "Rio", T1, "f1")]))
    assert len(folders(scratch + "/clientes_cadastrados")) == 3 and store.read("clientes_cadastrados").count() == 5


def test_few_keys_rewrite_few_buckets_and_a_failed_write_loses_nothing(spark, scratch, monkeypatch):
    store = SilverStore(spark, scratch, buckets=40)
    store.ensure_tables()
    people = [customer(f"CLI{i}", "a@x", "Rio", T1, "f1") for i in range(300)]
    store.upsert_master(E.CUSTOMERS, bronze(spark, E.CUSTOMERS, people))
    before = folders(scratch + "/clientes_cadastrados")
    assert len(before) == 40
    ten = bronze(spark, E.CUSTOMERS, [customer(f"CLI{i}", "b@x", "Rio", T2, "f2") for i in range(10)])
    with monkeypatch.context() as broken:
        broken.setattr(store.tables, "commit", lambda changes: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert_master(E.CUSTOMERS, ten)
    assert store.read("clientes_cadastrados").where("email = 'a@x'").count() == 300
    before = folders(scratch + "/clientes_cadastrados")
    store.upsert_master(E.CUSTOMERS, ten)
    assert 1 <= len(folders(scratch + "/clientes_cadastrados") - before) <= 10
    assert {r["email"]: r["count"] for r in store.read("clientes_cadastrados").groupBy("email").count().collect()} == {"a@x": 290, "b@x": 10}


def test_stored_ids_pass_a_filter_before_the_join(spark):
    stored = spark.range(200_000).selectExpr("concat('PIX', id) AS id_transacao").union(spark.sql("SELECT NULL"))
    new = spark.range(199_990, 200_010).selectExpr("concat('PIX', id) AS id_transacao")
    found = might_match(stored, new, "id_transacao")
    assert {r[0] for r in found.collect()} >= {f"PIX{i}" for i in range(199_990, 200_000)} and found.count() < 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "getbit" in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
