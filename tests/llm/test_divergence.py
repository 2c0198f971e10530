"""Divergence between sources against a direct computation over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from lakebank.llm import divergence


def expected(rows, min_documents=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def share(c):
            return {t: 1 + int(Fraction(10**9 * (n + 2), sum(c.values()) + 2 * len(kept))) for t, n in c.items()}

        def cost(p, q):
            return (p - q) ** 2 // (p + q)

        usual = share(whole)
        for s, c in groups.items():
            p = share(c)
            pairs = [(o, sum(cost(p[t], q[t]) for t in kept)) for o, q in ((o, share(d)) for o, d in groups.items()) if o != s]
            terms = [(t, cost(p[t], usual[t])) for t in kept if c[t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, t, v, i) for i, (t, v) in enumerate(items[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_counts", [1 << 22, 20_000])
def test_given_documents(spark, sf001, monkeypatch, block_counts):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block_counts)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = divergence.source_divergence(docs.withColumn("term", docs.doc_id))
    assert sorted(map(tuple, got.collect())) == expected(map(tuple, docs.select("lang", "source", "text").collect()))


def test_odd_rows(spark):
    # Made-up texts: nulls, a language without kept terms, a source without terms, equal sources.
    rows = [(None, None, None), ("x", "a", "Éa éa B"), ("x", "b", None), ("en", "void", "12 !"), ("en", None, "one one")]
    rows += [("en", s, f"ONE two {s} ünï{i % 3}") for i in range(15) for s in ("a", "b", "a")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected(rows)
    assert divergence.source_divergence(docs.where("false")).count() == 0
