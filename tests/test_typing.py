"""Typing, coding and reject rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from lakebank import entities as E
from lakebank.functions import scalar as fx
from lakebank.operators import conform as C


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_dates_and_timestamps(spark):
    d = fx.parse_temporal("x", "date")
    assert one(spark, d, "2024-02-29") == dt.date(2024, 2, 29)
    assert one(spark, d, "2023-02-29") is None
    assert one(spark, d, "31/12/1980") is None
    assert one(spark, d, "2024-1-5") is None
    t = fx.parse_temporal("x", "timestamp")
    assert one(spark, t, "2026-11-02T04:58:02.336270") == dt.datetime(2026, 11, 2, 4, 58, 2, 336270)
    assert one(spark, t, "2026-11-02T04:58:02") == dt.datetime(2026, 11, 2, 4, 58, 2)
    assert one(spark, t, "2026-11-02 04:58:02") is None
    m = fx.parse_temporal("x", "month_end")
    assert one(spark, m, "02/2028") == dt.date(2028, 2, 29)
    assert one(spark, m, "13/2029") is None
    assert one(spark, m, "2/2028") is None


def test_money_codes_and_digits(spark):
    money = fx.to_money("x")
    assert one(spark, money, 12460.2, "x double") == decimal.Decimal("12460.2000")
    assert one(spark, money, 1e14, "x double") is None
    assert one(spark, money, float("nan"), "x double") is None
    assert one(spark, money, "1234,56") is None
    assert one(spark, fx.encode_category("x", E.ACCOUNT_TYPE_CODES), "poupança") == 2
    assert one(spark, fx.encode_category("x", E.ACCOUNT_TYPE_CODES), "poupanca") is None
    assert one(spark, fx.encode_category("x", E.ACCOUNT_TYPE_CODES), "salario ") is None
    assert one(spark, fx.digits_as_int("x"), "123456-7") == 1234567
    assert one(spark, fx.digits_as_int("x"), "--") is None
    assert one(spark, fx.int_if_all_digits("x"), "0042") == 42
    assert one(spark, fx.int_if_all_digits("x"), "42a") is None
    assert one(spark, fx.digits_only("x"), "+55 (11) 91234-5678") == "5511912345678"


def test_installment_and_ids(spark):
    df = spark.createDataFrame([(100.25, 2), (10.0, 3), (5.0, 0)], "t double, n long")
    got = [r[0] for r in df.select(fx.installment_amount("t", "n")).collect()]
    assert got == [decimal.Decimal("50.1300"), decimal.Decimal("3.3300"), None]
    assert one(spark, fx.format_id("CLI", F.col("x"), 6), 1234567, "x long") == "CLI1234567"
    assert one(spark, fx.format_id("PIX", F.col("x"), 6, F.lit(dt.date(2026, 11, 2))), 7, "x long") == "PIX20261102000007"


def _bronze_cards(spark, rows):
    # Made-up card records, including a null key, an unknown brand and an invalid expiry.
    return spark.createDataFrame(rows, E.SPECS[E.CARDS].bronze_schema())


def test_card_rejects_partition_the_input(spark):
    ts = dt.datetime(2026, 11, 3, 0, 2)
    base = ["CONTA0000001", "Visa", "1234", 1000, 500.0, "02/2028", "ativo", "crédito", "2024-01-01", "f", ts, "o"]
    rows = [
        ["CARD0000001", *base],
        [None, *base],
        ["CARD0000002", base[0], "Amex", *base[2:]],
        ["CARD0000003", *base[:5], "13/2029", *base[6:]],
    ]
    df = _bronze_cards(spark, rows)
    clean, rejected = C.split_rejects(df, E.CARDS, "id_cartao")
    assert clean.count() + rejected.count() == df.count()
    reasons = {r["id_cartao"]: r["motivos"] for r in rejected.collect()}
    assert reasons == {None: ["id_nulo"], "CARD0000002": ["bandeira_invalido"],
                       "CARD0000003": ["data_expiracao_invalido"]}


def test_unify_keeps_raw_values_and_fills_missing(spark):
    ts = dt.datetime(2026, 11, 3)
    pix = spark.createDataFrame([["PIX1", "A", "B", 10.5, "k", "CPF", None, "aprovada", "2026-11-02T01:00:00",
                                  "2026-11-02", "f1", ts, "o"]], E.SPECS[E.PIX].bronze_schema())
    card = spark.createDataFrame([["CARD1", "C1", 20.0, 2, 10.0, " Loja ", "saude", "X", "SP", "débito", "estornada",
                                   "2026-11-02T02:00:00", "2026-11-02", "f2", ts, "o"]], E.SPECS[E.CARD_TX].bronze_schema())
    u = C.unify_transactions(card, pix)
    assert len(u.columns) == 20
    rows = {r["id_transacao"]: r for r in u.collect()}
    assert rows["PIX1"]["id_cartao"] is None and rows["PIX1"]["tipo_chave_pix_destino"] == "CPF"
    assert rows["CARD1"]["id_conta_origem"] is None and rows["CARD1"]["estabelecimento"] == " Loja "
    typed = {r["id_transacao"]: r for r in C.conform_transactions(u).collect()}
    assert typed["CARD1"]["status"] == 4 and typed["PIX1"]["valor_total_transacao"] == decimal.Decimal("10.5000")
