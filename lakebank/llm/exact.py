"""Exact deduplication of documents by content.

Rows meet by a 128-bit hash of their text; inside a hash value they are
grouped by the text itself, so two texts that share a hash stay apart.  Only
one copy of a text leaves each task, so a group that holds a third of all rows
moves as a handful of rows.  The rows themselves are matched to their group by
hashes alone, without moving their texts again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold_ascii_case(text: Column) -> Column:
    """Lower-cases A-Z only; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def row_key(id: Column, text: Column) -> Column:
    """A digest of a row's id and text, never null; only rows that agree in both share it."""
    part = lambda c: F.coalesce(F.sha2(c.cast("string").cast("binary"), 256), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(" ", part(id), part(text))))


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    row with the ``smallest`` (or ``largest``) id stays.

    Null texts count as empty and are equal to empty ones.  Rows with a null id
    are counted but stay only if no equal text has an id.  Rows that repeat an
    id and its text are marked alike.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    rows = docs.select(F.col(id).alias("id"), fold_ascii_case(F.coalesce(F.col(text), F.lit(""))).alias("body"))
    rows = rows.withColumn("hash", F.unhex(F.md5("body")))
    chosen = F.min("id") if keep == "smallest" else F.max("id")
    groups = (rows.groupBy("hash", "body").agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = rows.select("id", "hash", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns.

    Texts are equal as in :func:`exact_groups`.  A row without an id stays only
    if no equal text has one; of rows with the same id, or with none, one stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    body = fold_ascii_case(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(body)).alias("hash"), F.unhex(F.sha2(body, 256)).alias("sha256"),
                       F.struct(F.col(id).isNull() if keep == "smallest" else F.col(id).isNotNull(), F.col(id),
                                row_key(F.col(id), F.col(text))).alias("rank"))
    chosen = F.min_by("row", "rank") if keep == "smallest" else F.max_by("row", "rank")
    return rows.groupBy("hash", "sha256").agg(chosen.alias("row")).select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among the documents table; of equal texts the newest row (largest id) stays."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"), keep="largest")
