"""The five bank entities: keys, landing fields, bronze types and code tables.

Landing files carry each record as a JSON object.  Bronze keeps the landing
fields with the types below plus three lineage columns; silver types and codes
every value (see :mod:`lakebank.operators.conform`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMERS = "clientes"
ACCOUNTS = "contas"
CARDS = "cartoes"
PIX = "transacoes_pix"
CARD_TX = "transacoes_cartao"

ENTITIES = (CUSTOMERS, ACCOUNTS, CARDS, PIX, CARD_TX)
MASTERS = (CUSTOMERS, ACCOUNTS, CARDS)
TRANSACTIONS = (PIX, CARD_TX)

# Lineage columns that the bronze loader adds to every record.
FILENAME = "filename"
INGESTED_AT = "timestamp_ingestao_bronze"
ORIGIN = "origem_arquivo"
LINEAGE = (FILENAME, INGESTED_AT, ORIGIN)

# Silver table written for each entity; both transaction entities share one.
SILVER_TABLE = {
    CUSTOMERS: "clientes_cadastrados",
    ACCOUNTS: "contas_clientes",
    CARDS: "cartoes_cred_debt",
    PIX: "transacoes_cred_debt_pix",
    CARD_TX: "transacoes_cred_debt_pix",
}
SILVER_TABLES = (
    "clientes_cadastrados",
    "contas_clientes",
    "cartoes_cred_debt",
    "transacoes_cred_debt_pix",
)

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


@dataclass(frozen=True)
class Entity:
    """One bank entity: its name, key column and landing fields with bronze types."""

    name: str
    key: str
    fields: tuple[tuple[str, T.DataType], ...]

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def origin_tag(self) -> str:
        return f"{self.name}_bank_crm"

    def landing_text_schema(self) -> T.StructType:
        """Every landing field as text: numbers keep their JSON text, nothing is lost."""
        return T.StructType([T.StructField(n, S) for n, _ in self.fields])

    def landing_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.fields])

    def bronze_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, t) for n, t in self.fields]
            + [
                T.StructField(FILENAME, S),
                T.StructField(INGESTED_AT, T.TimestampNTZType()),
                T.StructField(ORIGIN, S),
            ]
        )


SPECS: dict[str, Entity] = {
    CUSTOMERS: Entity(
        CUSTOMERS,
        "id_cliente",
        (
            ("id_cliente", S), ("nome", S), ("cpf", S), ("data_nascimento", S),
            ("email", S), ("telefone", S), ("cidade", S), ("estado", S), ("cep", S),
            ("data_cadastro", S), ("score_credito", L),
        ),
    ),
    ACCOUNTS: Entity(
        ACCOUNTS,
        "id_conta",
        (
            ("id_conta", S), ("id_cliente", S), ("agencia", S), ("numero_conta", S),
            ("tipo_conta", S), ("saldo_inicial", D), ("limite_cheque_especial", L),
            ("data_abertura", S), ("status", S),
        ),
    ),
    CARDS: Entity(
        CARDS,
        "id_cartao",
        (
            ("id_cartao", S), ("id_conta", S), ("bandeira", S), ("ultimos_4_digitos", S),
            ("limite_total", L), ("limite_disponivel", D), ("data_expiracao", S),
            ("status", S), ("modalidade", S), ("data_emissao", S),
        ),
    ),
    PIX: Entity(
        PIX,
        "id_transacao",
        (
            ("id_transacao", S), ("id_conta_origem", S), ("id_conta_destino", S),
            ("valor", D), ("chave_pix_destino", S), ("tipo_chave", S), ("descricao", S),
            ("status", S), ("timestamp", S), ("data_processamento", S),
        ),
    ),
    CARD_TX: Entity(
        CARD_TX,
        "id_transacao",
        (
            ("id_transacao", S), ("id_cartao", S), ("valor_total", D), ("parcelas", L),
            ("valor_parcela", D), ("estabelecimento", S), ("categoria", S),
            ("cidade_estabelecimento", S), ("estado_estabelecimento", S),
            ("modalidade", S), ("status", S), ("timestamp", S), ("data_processamento", S),
        ),
    ),
}

# Label-to-code tables for the coded silver columns.  Labels match exactly:
# case, accents and spaces count, and any other label has no code.
ACCOUNT_TYPE_CODES = {"corrente": 1, "poupança": 2, "salário": 3}
ACCOUNT_STATUS_CODES = {"ativa": 1, "inativa": 2, "encerrada": 3}
CARD_BRAND_CODES = {"Visa": 1, "Mastercard": 2, "Elo": 3, "Hipercard": 4}
CARD_STATUS_CODES = {"ativo": 1, "bloqueado": 2, "cancelado": 3}
CARD_MODE_CODES = {"crédito": 1, "débito": 2, "crédito e débito": 3}
TX_STATUS_CODES = {"aprovada": 1, "recusada": 2, "pendente": 3, "estornada": 4}

APPROVED = 1
DECLINED = 2
ACTIVE = 1

# Coded columns per entity, as (bronze column, code table).
CODED_COLUMNS: dict[str, tuple[tuple[str, dict[str, int]], ...]] = {
    ACCOUNTS: (("tipo_conta", ACCOUNT_TYPE_CODES), ("status", ACCOUNT_STATUS_CODES)),
    CARDS: (
        ("bandeira", CARD_BRAND_CODES),
        ("status", CARD_STATUS_CODES),
        ("modalidade", CARD_MODE_CODES),
    ),
    PIX: (("status", TX_STATUS_CODES),),
    CARD_TX: (("status", TX_STATUS_CODES),),
}

# Channel names used in gold and reports.
CHANNEL_CARD = "cartao"
CHANNEL_PIX = "pix"
