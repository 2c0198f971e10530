"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of the documents table; the last one returns the pieces
of all remaining documents with their places in the sequences.  ``sf_dir`` is
the folder of the tables that a stage needs besides the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakebank.llm import exact, language, mixing, packing, simhash
from lakebank.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters; texts in several languages stay."""
    return language.keep_known(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each distinct text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by near fingerprints."""
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins poor and toxic documents until the target shares of tokens hold."""
    return mixing.mix(docs, mixing.labelled_domains(spark, sf_dir), mixing.TARGET_SHARES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens; ``ids`` holds the token ids of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("domain mixing", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; every stage's result is written before the next one reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
