"""The corpus pipeline: every stage works on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from lakebank.llm import mixing


def test_stages(spark, sf0001):
    first = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.schema == first.schema
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.where("length > 0 AND octet_length(ids) = 4 * length AND crc32(ids) = ids_crc32").count() == packed.count()


def test_documents_that_share_an_id_are_judged_one_by_one(spark, sf0001):
    first = spark.read.parquet(f"{sf0001}/documents.parquet")
    for same in ("CAST(NULL AS BIGINT)", "CAST(7 AS BIGINT)"):
        clean = first.limit(40).selectExpr(f"{same} AS doc_id", "text", "lang", "source", "n_chars")
        blank = clean.limit(1).selectExpr("doc_id", "'12 !' AS text", "lang", "source", "n_chars")
        kept = corpus_pipeline.keep_known_languages(spark, first.union(clean).union(blank), sf0001)
        assert kept.count() == first.count() + 40 and kept.where("text = '12 !'").count() == 0


def test_texts_in_three_languages_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = [docs.where(f"lang = '{x}' AND length(text) > 400").orderBy("doc_id").first()["text"][:400] for x in ("en", "de", "fr")]
    mixed = spark.createDataFrame([(-1, "\n".join(texts), None, None, 1200)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(mixed), sf0001)
    assert kept.where("doc_id = -1").count() == 1


def test_one_row_of_repeated_and_nameless_copies_stays(spark, sf0001):
    text, lone = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(5, text), (5, text), (None, text), (6, text.upper()), (None, lone), (None, lone), (None, lone), (9, "other words"),
            (9, "and a second text of this id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted([(5, text), (None, lone), *rows[-2:]], key=repr)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(map(tuple, stage(spark, docs, sf0001).collect()), key=repr) == expected


def test_mixing_judges_documents_without_an_id_one_by_one(spark):
    # Made-up texts: each domain has words of its own.
    kinds = ["toxic"] * 40 + ["good"] * 60
    rows = spark.createDataFrame([(i, f"{k} {k}ish {k}ly w{i}", k) for i, k in enumerate(kinds)],
                                 "doc_id int, text string, domain string")
    docs = rows.select("doc_id", "text").union(rows.selectExpr("NULL", "concat(text, ' x')"))
    kept = mixing.mix(docs, rows.select("doc_id", "domain"), mixing.TARGET_SHARES).where("doc_id IS NULL")
    good = kept.where("text LIKE 'good%'").count()
    assert good >= 57 and kept.count() - good < 10


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
