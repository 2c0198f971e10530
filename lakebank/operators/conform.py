"""Bronze to silver: renames, the transaction union, typing and reject reasons.

Every silver column is one Spark expression over a bronze row, declared once
per entity in a *rule*: (silver column, expression, bronze input column).  The
same rules type rows (``conform_*``) and explain rejects (``reject_reasons``):
a row is rejected for a column when its input is not null but the typed value
is.  Nothing here deduplicates; see :mod:`lakebank.operators.merge`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakebank import entities as E
from lakebank.functions import scalar as fx

Rule = tuple[str, Column, str | None]

# The 18 transaction columns shared by both channels, in silver order.
UNIFIED_COLUMNS = (
    "id_transacao", "id_cartao", "id_conta_origem", "id_conta_destino", "chave_pix_destino",
    "tipo_chave_pix_destino", "descricao_pix", "valor_total_transacao", "parcelas",
    "valor_parcela", "estabelecimento", "categoria", "cidade_estabelecimento",
    "estado_estabelecimento", "modalidade", "status", "timestamp_transacao", "data_processamento",
)
UNIFIED_TYPES = {
    "valor_total_transacao": T.DoubleType(), "parcelas": T.LongType(), "valor_parcela": T.DoubleType(),
}


def project_pix(df: DataFrame) -> DataFrame:
    """PIX bronze rows in the unified transaction names; lineage passes through."""
    renames = {"valor": "valor_total_transacao", "tipo_chave": "tipo_chave_pix_destino",
               "descricao": "descricao_pix", "timestamp": "timestamp_transacao"}
    keep = ["id_transacao", "id_conta_origem", "id_conta_destino", "valor", "chave_pix_destino",
            "tipo_chave", "descricao", "status", "timestamp", "data_processamento"]
    cols = [F.col(c).alias(renames.get(c, c)) for c in keep]
    cols += [F.col(c) for c in (E.INGESTED_AT, E.FILENAME) if c in df.columns]
    return df.select(*cols)


def project_card_tx(df: DataFrame) -> DataFrame:
    """Card-purchase bronze rows in the unified transaction names; lineage passes through."""
    renames = {"valor_total": "valor_total_transacao", "timestamp": "timestamp_transacao"}
    keep = [n for n in E.SPECS[E.CARD_TX].field_names]
    cols = [F.col(c).alias(renames.get(c, c)) for c in keep]
    cols += [F.col(c) for c in (E.INGESTED_AT, E.FILENAME) if c in df.columns]
    return df.select(*cols)


def unify_transactions(card: DataFrame, pix: DataFrame) -> DataFrame:
    """Bag union of card purchases and PIX transfers by column name.

    Columns a channel lacks are null on its rows; values stay as sent.
    """
    c, p = project_card_tx(card), project_pix(pix)
    lineage = [x for x in (E.INGESTED_AT, E.FILENAME) if x in c.columns and x in p.columns]
    u = c.unionByName(p, allowMissingColumns=True)
    cols = []
    for name in UNIFIED_COLUMNS:
        col = F.col(name)
        cols.append(col.cast(UNIFIED_TYPES[name]).alias(name) if name in UNIFIED_TYPES else col.cast("string").alias(name))
    return u.select(*cols, *lineage)


def _rules(entity: str) -> list[Rule]:
    c = F.col
    ts = (E.INGESTED_AT,)
    if entity == E.CUSTOMERS:
        return [
            ("id_cliente", c("id_cliente"), None),
            ("nome_cliente", c("nome"), None),
            ("cpf", c("cpf"), None),
            ("data_nascimento", fx.parse_temporal("data_nascimento", "date"), "data_nascimento"),
            ("email", c("email"), None),
            ("telefone", fx.digits_only("telefone"), "telefone"),
            ("cidade", c("cidade"), None),
            ("estado", c("estado"), None),
            ("cep", fx.digits_as_int("cep"), "cep"),
            ("data_cadastro", fx.parse_temporal("data_cadastro", "date"), "data_cadastro"),
            ("score_credito", c("score_credito").try_cast("int"), "score_credito"),
            ("timestamp_ingestao", c(*ts), None),
        ]
    if entity == E.ACCOUNTS:
        limit = fx.to_money("limite_cheque_especial")
        return [
            ("id_conta", c("id_conta"), None),
            ("id_cliente", c("id_cliente"), None),
            ("agencia_conta", fx.int_if_all_digits("agencia"), "agencia"),
            ("numero_conta", fx.digits_as_int("numero_conta"), "numero_conta"),
            ("tipo_conta", fx.encode_category("tipo_conta", E.ACCOUNT_TYPE_CODES, "smallint"), "tipo_conta"),
            ("saldo_inicial", fx.to_money("saldo_inicial"), "saldo_inicial"),
            ("cheque_especial_status",
             F.when(limit > 0, F.lit(1)).when(limit == 0, F.lit(0)).cast("tinyint"), None),
            ("limite_cheque_especial", limit, "limite_cheque_especial"),
            ("data_abertura", fx.parse_temporal("data_abertura", "date"), "data_abertura"),
            ("status", fx.encode_category("status", E.ACCOUNT_STATUS_CODES, "smallint"), "status"),
            ("timestamp_ingestao", c(*ts), None),
        ]
    if entity == E.CARDS:
        return [
            ("id_cartao", c("id_cartao"), None),
            ("id_conta", c("id_conta"), None),
            ("bandeira", fx.encode_category("bandeira", E.CARD_BRAND_CODES, "smallint"), "bandeira"),
            ("ultimos_4_digitos", fx.int_if_all_digits("ultimos_4_digitos"), "ultimos_4_digitos"),
            ("limite_total", fx.to_money("limite_total"), "limite_total"),
            ("limite_disponivel", fx.to_money("limite_disponivel"), "limite_disponivel"),
            ("data_expiracao", fx.parse_temporal("data_expiracao", "month_end"), "data_expiracao"),
            ("status", fx.encode_category("status", E.CARD_STATUS_CODES, "smallint"), "status"),
            ("modalidade", fx.encode_category("modalidade", E.CARD_MODE_CODES, "tinyint"), "modalidade"),
            ("data_emissao", fx.parse_temporal("data_emissao", "date"), "data_emissao"),
            ("timestamp_ingestao", c(*ts), None),
        ]
    if entity == "transacoes":
        rules: list[Rule] = []
        for name in UNIFIED_COLUMNS:
            if name in ("valor_total_transacao", "valor_parcela"):
                rules.append((name, fx.to_money(name), name))
            elif name == "parcelas":
                rules.append((name, c(name).try_cast("int"), name))
            elif name == "status":
                rules.append((name, fx.encode_category(name, E.TX_STATUS_CODES, "tinyint"), name))
            elif name == "timestamp_transacao":
                rules.append((name, fx.parse_temporal(name, "timestamp"), name))
            elif name == "data_processamento":
                rules.append((name, fx.parse_temporal(name, "date"), name))
            else:
                rules.append((name, c(name).cast("string"), None))
        rules.append(("timestamp_ingestao", c(*ts), None))
        return rules
    raise ValueError(f"no silver rules for {entity!r}")


def _conform(df: DataFrame, entity: str) -> DataFrame:
    return df.select(*[expr.alias(name) for name, expr, _ in _rules(entity)])


def conform_customers(df: DataFrame) -> DataFrame:
    """Bronze customers to the 12 silver columns, one output row per input row."""
    return _conform(df, E.CUSTOMERS)


def conform_accounts(df: DataFrame) -> DataFrame:
    """Bronze accounts to the 11 silver columns; labels coded, overdraft flag derived."""
    return _conform(df, E.ACCOUNTS)


def conform_cards(df: DataFrame) -> DataFrame:
    """Bronze cards to the 11 silver columns; labels coded, expiry month to a date."""
    return _conform(df, E.CARDS)


def conform_transactions(unified: DataFrame) -> DataFrame:
    """Unified transactions (see :func:`unify_transactions`) to the 19 silver columns."""
    return _conform(unified, "transacoes")


CONFORMERS = {
    E.CUSTOMERS: conform_customers,
    E.ACCOUNTS: conform_accounts,
    E.CARDS: conform_cards,
}


def reject_reasons(df: DataFrame, entity: str, key: str) -> Column:
    """Sorted distinct reasons why a bronze row cannot be typed cleanly.

    ``id_nulo`` for a null key; ``<silver column>_invalido`` when a non-null
    input becomes null under the silver typing.  Empty for a clean row.
    """
    checks = [F.when(F.col(key).isNull(), F.lit("id_nulo"))]
    for name, expr, source in _rules(entity):
        if source is not None:
            checks.append(F.when(F.col(source).isNotNull() & expr.isNull(), F.lit(f"{name}_invalido")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_rejects(df: DataFrame, entity: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into (clean, rejected); ``rejected`` carries ``motivos``.

    Clean plus rejected rows equal the input: every row lands on exactly one side.
    """
    tagged = df.withColumn("motivos", reject_reasons(df, entity, key))
    clean = tagged.where(F.size("motivos") == 0).drop("motivos")
    rejected = tagged.where(F.size("motivos") > 0)
    return clean, rejected
