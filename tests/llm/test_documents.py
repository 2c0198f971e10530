"""Document operators against brute force, on made-up texts with nulls, ties, copies and odd columns."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakebank.llm import exact, language, licenses, mixing, packing, simhash, substrings

LONG = " ".join(f"w{i * i % 97}" for i in range(9000))
PASSAGE = " ".join(f"common{i}" for i in range(20))
TEXTS = [None, "", "  \t\n", "One two", "one TWO", "É one", "é one", PASSAGE, f"start {PASSAGE} end", f"x\n{PASSAGE}",
         " ".join(["again"] * 40), " ".join(["again"] * 40), LONG, LONG + " more", "a  b   c", "— —", "123 456"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids fall while texts go on; further columns have names that the operators use themselves."""
    rows = [(100 - i, t, "x", 1, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, hash int, words array<string>").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups(docs, nothing):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[fold(t)].append(100 - i)
    for keep, choose in (("smallest", min), ("largest", max)):
        got = {r["doc_id"]: tuple(r)[1:] for r in exact.exact_groups(docs, keep=keep).collect()}
        assert got == {i: (choose(g), len(g), i == choose(g), hashlib.sha256(t.encode()).hexdigest())
                       for t, g in groups.items() for i in g}
    assert exact.drop_exact_copies(docs).columns == docs.columns
    assert exact.drop_exact_copies(docs).count() == len(groups)
    assert exact.exact_groups(nothing).count() == 0


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("group_suffixes", [1 << 21, 50])
def test_repeated_passages(docs, nothing, group_suffixes):
    first = {}
    for i in sorted(range(len(TEXTS)), reverse=True):
        w = words(TEXTS[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), 100 - i)
    expected = {}
    for i, t in enumerate(TEXTS):
        w = words(t)
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < 100 - i:
                gone[k:k + 13] = True
        expected[100 - i] = (len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g))
    found = substrings.remove_repeats(docs, group_suffixes=group_suffixes)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()} == expected
    assert substrings.remove_repeats(nothing).count() == 0


def slow_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, nothing):
    prints = {100 - i: slow_fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.drop_near_copies(docs).count() == len(set(group.values()))
    assert simhash.near_copies(nothing).count() == 0


@pytest.mark.parametrize("depth", [0, 5, 12])
def test_trees_find_every_near_pair(depth):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 300, dtype=np.uint64)
    noise = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in base], np.uint64)
    values = np.unique(np.concatenate([base, base ^ noise]))
    counts = [np.bincount((values >> np.uint64(shift) & np.uint64(0xFFFF)).astype(int), minlength=1 << 16) for shift in (0, 16, 32, 48)]
    trees = simhash.build_trees(counts, depth)
    met = set()
    for tree in trees:
        row, leaf, home = simhash.deal(simhash.plan_shards(tree, 1), values)
        for k in np.unique(leaf):
            at = leaf == k
            a, b = simhash.link_leaf(values[row[at]], home[row[at] * 0 + np.flatnonzero(at)], 4)
            met |= {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    for a, b in zip(base, base ^ noise):
        linked, new = {int(a)}, {int(a)}
        while new:
            new = {y for p in met if p & new for y in p} - linked
            linked |= new
        assert int(b) in linked


def test_stretches_are_counted_for_negative_prints(spark):
    prints = [-1, 0, 0x0001000200030004, -(1 << 63)]
    counts = simhash.count_values(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    for k, values in enumerate(zip(*[[(p >> 16 * k) & 0xFFFF for k in range(4)] for p in prints])):
        assert counts[k].tolist() == np.bincount(values, minlength=1 << 16).tolist()


def test_packing_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, max_tokens=64).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(TEXTS):
        pieces = [found[100 - i][k] for k in range(len(found[100 - i]))]
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert all(p["length"] == 64 for p in pieces[1:])
        assert [p["start"] for p in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 101, 5000)
    for documents, attention in ((100, 10_000), (3, 10_000), (100, 4_000)):
        attention = max(attention, int(lengths.max()) ** 2)
        sequence, offset = packing.best_fit(lengths, 100, documents, attention, (1.0, 0.1, 0.1))
        assert np.bincount(sequence, lengths).max() <= 100
        assert np.bincount(sequence).max() <= documents
        assert np.bincount(sequence, lengths**2).max() <= attention
    assert packing.best_fit(lengths, 100, 100, 10_000, (1.0, 0.01, 0.01))[0].max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_language_of_spans(spark, docs, nothing):
    # Made-up sentences in three languages, one of them in another script.
    de, en = "der hund und die katze schlafen nicht auf dem dach", "the dog and the cat never sleep upon this roof"
    ru = "собака и кошка не спят на крыше"
    labelled = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate([(de, "de"), (en, "en"), (ru, "ru"), (None, "en")] * 5)],
                                     "doc_id int, text string, lang string")
    model = language.train(labelled)
    mixed = spark.createDataFrame([(1, f"{en} {en} {de} {de} {de}"), (2, ru), (3, None), (4, "12 — !"), (None, de)],
                                  "doc_id int, text string")
    got = {r["doc_id"]: r for r in language.identify(mixed, model).collect()}
    assert [(s["lang"], s["n_words"]) for s in got[1]["spans"]] == [("en", 20), ("de", 30)]
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, None)] == ["de", "ru", "und", "und", "de"]
    assert got[3]["score"] == 0 and got[2]["score"] == 1
    assert language.identify(docs, model).count() == len(TEXTS)
    assert language.identify(docs, language.train(labelled.where("false"))).where("lang_pred != 'und'").count() == 0
    assert language.identify(nothing, model).count() == 0


def test_long_texts_take_little_memory(spark, monkeypatch):
    # Made-up words; bounded parts give the spans of the whole.
    words = {x: [f"{x}{c}{d}" for c in "abcdefgh" for d in "mnop"] for x in ("ka", "zu")}
    labelled = spark.createDataFrame([(i, " ".join(w * 20), x) for i, (x, w) in enumerate(words.items())], "doc_id int, text string, lang string")
    model = language.train(labelled)
    text = pa.array([" ".join(words["ka"] * 800 + words["zu"] * 900 + words["ka"] * 50)])
    whole = language.find_spans(text, model, language.SWITCH_PENALTY)
    assert whole[2:4].T.tolist() == [[0, 25_600], [25_600, 28_800], [54_400, 1600]]
    monkeypatch.setattr(language, "SLICE_BYTES", 20_000)
    tracemalloc.start()
    in_parts = language.label_texts(text, model, language.SWITCH_PENALTY)
    assert tracemalloc.get_traced_memory()[1] < 5 << 20
    tracemalloc.stop()
    assert in_parts[2].tolist() == whole.tolist()


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").select("lang", "lang_pred").collect()
    assert len(rows) > 100 and np.mean([a == b for a, b in rows]) >= 0.98


def test_rare_languages_and_domains_are_learned(spark):
    # Made-up texts: each group has words of its own.
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 1000 = 7, 'rare', 'common') AS lang",
                                        "concat(lang, 'ish ', lang, 'ly w', id) AS text").withColumn("domain", F.col("lang"))
    assert language.train(rows, sample_documents=50).languages == ["common", "rare"]
    nameless = rows.withColumn("doc_id", F.lit(None).cast("long"))
    assert language.train(nameless, sample_documents=50).languages == ["common", "rare"]
    domains = ["common", "rare"]
    model = mixing.train(rows, rows.select("doc_id", "domain"), domains, sample_documents=50)
    rare = mixing.memberships(rows, model, domains).agg(F.sum(F.col("p")[1])).first()[0]
    assert 2 < rare < 6


def test_mixture_meets_targets(spark, sf001, docs, nothing):
    def tokens(rates, rate, domain):
        return rates.agg(F.sum(F.expr(f"tokens * {rate} * membership['{domain}']"))).first()[0]

    labels = mixing.labelled_domains(spark, sf001)
    # There is more poor and toxic text than these shares, so they are filled.
    filled = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
    plenty = mixing.mixture_rates(spark.read.parquet(f"{sf001}/documents.parquet"), labels, filled)
    for rates, shares in ((plenty, filled), (mixing.document_mixture(spark, sf001), mixing.TARGET_SHARES)):
        rates = rates.cache()
        got = {d: tokens(rates, "rate", d) for d in shares}
        for domain, share in shares.items():
            off = got[domain] / sum(got.values()) - share
            assert abs(off) < 0.01 if shares is filled else off < 0.01 or domain == "good"
        assert got["good"] > 0.98 * tokens(rates, "1", "good")
        assert rates.where("rate < 0 OR rate > 1 OR copies NOT IN (0, 1)").count() == 0
    assert mixing.mix(docs, labels.where("false"), mixing.TARGET_SHARES).count() == len(TEXTS)
    assert mixing.mixture_rates(nothing, labels, mixing.TARGET_SHARES).count() == 0


def test_mixture_keeps_good_text_of_clean_corpora(spark):
    # Made-up texts: each domain has words of its own.
    kinds = ["toxic"] + ["poor"] * 3 + ["good"] * 396
    rows = spark.createDataFrame([(i, f"{k} {k}ish {k}ly w{i % 7}", k) for i, k in enumerate(kinds)],
                                 "doc_id int, text string, domain string")
    for labels in (rows, rows.where("domain != 'toxic'")):
        rates = mixing.mixture_rates(rows, labels.select("doc_id", "domain"), mixing.TARGET_SHARES)
        kept = {r["doc_id"] for r in rates.where("copies = 1").collect()}
        assert kept >= {i for i, k in enumerate(kinds) if k == "good"}


def test_licences_by_sentence_and_order(spark, nothing):
    bsd = [s for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse") for s in licenses.SENTENCES[name]]
    texts = {
        "two": ("Words. Released under the MIT License. Licensed under the Apache\n License, Version 2.0.", ["Apache-2.0", "MIT"]),
        "bsd3": (bsd[0] + ":\n\n" + ". ".join(bsd[1:]) + ".", ["BSD-3-Clause"]),
        "bsd2": (". ".join(bsd[:3]) + ".", ["BSD-2-Clause"]),
        "order": (". ".join([bsd[2], bsd[1], bsd[0]]) + ".", []),
        "line": ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        "talk": ("A driving licence costs money. The MIT License is short.", []),
        "none": (None, []), "empty": ("", []),
    }
    rows = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id string, text string")
    got = {r["doc_id"]: sorted(r["licenses"]) for r in licenses.scan_licenses(rows).collect()}
    assert got == {k: found for k, (_, found) in texts.items()}
    assert licenses.scan_licenses(nothing).count() == 0
    for name, sentences in licenses.SENTENCES.items():
        assert all(re.search(licenses.HINT, s) for s in sentences), name
