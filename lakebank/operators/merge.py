"""Version selection and merges: keep one row per key, upsert, insert-only.

``pick_version`` keeps one row per key with ``max``/``min`` over a struct whose
leading fields are the ordering.  Unlike ``row_number`` over a window, this is
an aggregate: Spark combines each key map-side before the shuffle, so a key
holding a large share of the rows costs one row per map task, not one task
holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "_row"
_VERSION = "_version"


def pick_version(df: DataFrame, key: str, order_by: Sequence[str], tie_break: Sequence[str] = (),
                 keep: str = "last") -> DataFrame:
    """One row per non-null ``key``: the greatest (``keep="last"``) or least (``"first"``).

    Rows compare by ``order_by`` columns, then by ``tie_break`` columns as text,
    with nulls before any value; rows still tied are identical as text.  Each
    column travels through the shuffle once: ordering fields double as payload.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    types = dict(df.dtypes)
    fields, in_order = [], {}
    for c in order_by:
        in_order[c] = f"_o{len(fields)}"
        fields.append(F.col(c).alias(in_order[c]))
    for c in tie_break:
        if c in in_order:
            continue
        name = f"_o{len(fields)}"
        fields.append(F.col(c).cast("string").alias(name))
        if types[c] == "string":
            in_order[c] = name
    rest = [c for c in df.columns if c not in in_order]
    version = F.struct(*fields, F.struct(*rest).alias(_ROW))
    agg = F.max if keep == "last" else F.min
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(agg(version).alias(_VERSION))
    out = [F.col(f"{_VERSION}.{in_order[c]}").alias(c) if c in in_order else F.col(f"{_VERSION}.{_ROW}.{c}").alias(c)
           for c in df.columns]
    return picked.select(*out)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str], tie_break: Sequence[str] = ()) -> DataFrame:
    """The latest version of each key (greatest ordering)."""
    return pick_version(df, key, order_by, tie_break, keep="last")


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str], tie_break: Sequence[str] = ()) -> DataFrame:
    """The first version of each key (least ordering)."""
    return pick_version(df, key, order_by, tie_break, keep="first")


def upsert(target: DataFrame, source: DataFrame, key: str, version_col: str) -> DataFrame:
    """Type-1 upsert: one row per key, the newer of stored and incoming by ``version_col``.

    ``source`` holds at most one row per key.  An incoming row replaces the whole
    stored row (nulls included) when its version is not older; keys absent from
    ``source`` keep their stored row; nothing is deleted.  Merging the same
    source twice gives the same table.
    """
    cols = target.columns
    stored = target.select(*cols, F.lit(0).alias("_src"))
    incoming = source.select(*cols, F.lit(1).alias("_src"))
    both = stored.unionByName(incoming)
    version = F.struct(F.col(version_col).alias("_v"), F.col("_src"), F.struct(*cols).alias(_ROW))
    return (
        both.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias(_VERSION))
        .select(f"{_VERSION}.{_ROW}.*")
    )


# Bits of the filter in might_match: 131,072 numbers of 64 bits, whatever the tables hold.
FILTER_BITS = 1 << 23


def might_match(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys of ``stored``, without nearly all that ``new`` doesn't have.

    The hashed keys of ``new`` set bits of a filter (a Bloom filter with one
    hash) of fixed size, which every task gets.  Keys whose bit isn't set leave
    before any shuffle.  With many millions of new keys the filter lets
    everything pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = (new.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")).alias("_bits")))
    kept = stored.select(key, place.alias("_place")).join(F.broadcast(bits), F.shiftright("_place", 6) == F.col("_word"))
    return kept.where(F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1).select(key)


def insert_new(target_keys: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key is not stored yet; stored rows never change.

    Only the key column of the target is read.
    """
    return source.join(target_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
