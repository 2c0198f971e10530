"""Scalar column functions.

Each function takes and returns a :class:`~pyspark.sql.Column` built from
Spark's own expressions, so it runs inside whole-stage code generation.  A
value that cannot be converted becomes null instead of failing the job
(``try_*`` functions under ANSI mode).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(17, 4)
MONEY_SUM = T.DecimalType(27, 4)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
MONTH_YEAR = r"^(0[1-9]|1[0-2])/[0-9]{4}$"
UUID_SHAPE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_id(prefix: str, n: Column | str, width: int, day: Column | str | None = None) -> Column:
    """``prefix`` + optional ``yyyyMMdd`` of ``day`` + ``n`` zero-padded to ``width``.

    Wider numbers keep all their digits (unlike ``lpad``, which truncates).
    """
    number = F.format_string(f"%0{width}d", _col(n).cast("long"))
    if day is None:
        return F.concat(F.lit(prefix), number)
    return F.concat(F.lit(prefix), F.date_format(_col(day), "yyyyMMdd"), number)


def installment_amount(total: Column | str, n: Column | str) -> Column:
    """``total / n`` rounded half away from zero to cents, on exact decimals.

    The remainder is not redistributed, so instalments need not add up to the
    total.  Null when ``n`` is zero or either side is null.
    """
    quotient = F.try_divide(_col(total).cast(MONEY), _col(n).cast("int"))
    return F.round(quotient, 2).cast(MONEY)


def to_money(c: Column | str) -> Column:
    """Number or numeric text to DECIMAL(17,4); junk, NaN or |x| >= 10^13 give null."""
    return _col(c).try_cast(MONEY)


def digits_only(c: Column | str) -> Column:
    """The text with every character other than 0-9 removed."""
    return F.regexp_replace(_col(c).cast("string"), r"[^0-9]", "")


def digits_as_int(c: Column | str) -> Column:
    """The digits of the text as an integer; null when there is none or it overflows."""
    return digits_only(c).try_cast("int")


def int_if_all_digits(c: Column | str) -> Column:
    """The text as an integer when it is made only of digits, else null."""
    x = _col(c).cast("string")
    return F.when(x.rlike(r"^[0-9]+$"), x.try_cast("int"))


def parse_temporal(c: Column | str, kind: str) -> Column:
    """Parse text into a date or timestamp; anything else gives null.

    ``kind``: ``"date"`` for ISO ``yyyy-MM-dd``; ``"timestamp"`` for ISO local
    ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction; ``"month_end"`` for a
    card expiry ``MM/yyyy``, which becomes the last day of that month.
    """
    x = _col(c).cast("string")
    if kind == "date":
        return F.when(x.rlike(ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))
    if kind == "timestamp":
        return F.when(x.rlike(ISO_LOCAL_TIMESTAMP), x.try_cast(T.TimestampNTZType()))
    if kind == "month_end":
        first = F.try_to_date(F.concat(F.substring(x, 4, 4), F.lit("-"), F.substring(x, 1, 2), F.lit("-01")), "yyyy-MM-dd")
        return F.when(x.rlike(MONTH_YEAR), F.last_day(first))
    raise ValueError(f"unknown temporal kind {kind!r}")


def encode_category(c: Column | str, codes: Mapping[str, int], data_type: str = "smallint") -> Column:
    """Label to its code by exact match; an unknown or null label gives null."""
    pairs = []
    for label, code in codes.items():
        pairs += [F.lit(label), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast(data_type)


def decode_category(c: Column | str, codes: Mapping[str, int]) -> Column:
    """Code back to its label; a null or unknown code gives null."""
    pairs = []
    for label, code in codes.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("int"))


def channel(id_cartao: Column | str = "id_cartao") -> Column:
    """'cartao' for a card purchase (card id present), else 'pix'."""
    return F.when(_col(id_cartao).isNotNull(), F.lit("cartao")).otherwise(F.lit("pix"))


def uuid_from_hash(*parts: Column) -> Column:
    """A deterministic UUID-shaped text from the md5 of ``parts``."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def resolve_pix_key(kind: Column | str, cpf: Column | str, email: Column | str,
                    phone: Column | str, fallback: Column) -> Column:
    """The payee's tax id, email or phone by key type; otherwise ``fallback``."""
    k = _col(kind)
    chosen = (
        F.when(k == "CPF", _col(cpf))
        .when(k == "email", _col(email))
        .when(k == "telefone", _col(phone))
    )
    return F.coalesce(chosen, fallback)


def is_uuid_shape(c: Column | str) -> Column:
    """True when the text is 8-4-4-4-12 hexadecimal digits (case ignored)."""
    return F.coalesce(_col(c).rlike(UUID_SHAPE), F.lit(False))


@F.pandas_udf(T.StringType())
def normalize_text(s: pd.Series) -> pd.Series:
    """Trim surrounding white space, lower-case and compose to Unicode NFC.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    helper.  Callers aggregate first and normalize only distinct raw values.
    """
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip().lower()))


def age_in_years(birth: Column | str, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    b = _col(birth)
    years = F.year(as_of) - F.year(b)
    before_birthday = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
