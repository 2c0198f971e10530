"""Web archives, URL verdicts and nearest neighbours against plain Python."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakebank.llm import nearest, urls, warc


def test_archive_round_trip(spark, scratch):
    same, small = "é" * 600, "tiny"
    pages = {1: same, 2: small, 3: same, 4: None, 5: small, 6: same, 7: "x\r\n\r\n" * 900, 8: ""}
    rows = spark.createDataFrame([(i, f"http://a.example/{i} b", h, 0) for i, h in pages.items()]
                                 + [(None, None, "lone", 0)] * 2 + [(None, "http://a.example/", same, 0)],
                                 "page_id long, url string, html string, payload int")
    rows.repartition(3).write.parquet(scratch + "/pages.parquet")
    back = [tuple(r) for r in warc.archived_pages(spark, scratch, scratch + "/archive").collect()]
    lone = [(None, len(h.encode()), hashlib.sha1(h.encode()).hexdigest(), "response", None) for h in ("lone", "lone", same)]
    assert sorted(r[1:4] for r in back if r[0] is None) == sorted(r[1:4] for r in lone)
    got = {r[0]: r[1:] for r in back if r[0] is not None}
    expected = {}
    for i, h in pages.items():
        data = (h or "").encode()
        again = h == same and i != 6
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 6 if again else None)
    assert got == expected
    found = spark.read.format("warc").load(scratch + "/archive").where("record_type = 'revisit'")
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert {r["record_id"] for r in found.collect()} == {"urn:page:1", "urn:page:3"}
    bare = spark.read.format("warc").option("payload", "false").load(scratch + "/archive")
    assert bare.where("payload IS NULL").count() == len(pages) + len(lone)
    assert bare.select("record_id").distinct().count() == len(pages) + len(lone)


def test_pages_that_share_an_id_keep_their_payloads(spark):
    same, other = "s" * 1200, "o" * 1200
    pages = spark.createDataFrame([(1, "http://a.example/", same), (1, "http://a.example/", other), (2, None, same), (2, None, same)],
                                  "page_id int, url string, html string")
    got = [(r["record_id"], r["record_type"], bytes(r["payload"] or b"").decode()) for r in warc.archive_records(pages).collect()]
    assert sorted(got) == [("urn:page:1", "response", other), ("urn:page:1", "revisit", ""), ("urn:page:2", "response", same),
                           ("urn:page:2", "response", same)]


def test_archives_of_other_writers(spark, scratch):
    def record(number, body):
        return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
                .encode() + body + b"\r\n\r\n")

    bodies = [b"one", b"", b"three\r\n" * 50_000]
    with open(scratch + "/plain.warc", "wb") as out:
        out.write(b"".join(record(i, b) for i, b in enumerate(bodies)))
    with open(scratch + "/packed.warc.gz", "wb") as out:
        out.write(b"".join(gzip.compress(record(10 + i, b)) for i, b in enumerate(bodies)))
    warc.register(spark)
    got = {r["record_id"]: bytes(r["payload"]) for r in spark.read.format("warc").load(scratch).collect()}
    assert got == {f"urn:x:{k + i}": b for k in (0, 10) for i, b in enumerate(bodies)}


def test_rules_and_model(spark):
    cases = {
        "HTTP://Example.COM/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, None),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://online-casino.example.org/slots": ("online-casino.example.org", "/slots", None, "block"),
        "http://library.example.org/catalogue": ("library.example.org", "/catalogue", None, "allow"),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id int, url string, host string")
    weights = urls.train(urls.labelled_urls())
    got = {r["page_id"]: r for r in urls.judge_urls(pages, weights, urls.HOST_RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (verdict or got[i]["verdict"]) and got[i]["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.where("false"), weights, urls.HOST_RULES).count() == 0


def test_url_model_on_held_out_urls():
    examples, right = urls.labelled_urls(), []
    for k in range(5):
        weights = urls.train([e for i, e in enumerate(examples) if i % 5 != k])
        for host, path, blocked in examples[k::5]:
            found = np.unique(urls.buckets(host, path))
            right.append((weights[found].sum() / np.sqrt(len(found)) + weights[-1] > 0) == blocked)
    assert np.mean(right) >= 0.7


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((900, 24))
    vectors[500] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2001, [0.0] * 24, "x"), (2002, [float("nan")] + [1.0] * 23, "x"), (2003, [None] + [1.0] * 23, "x"),
             (2004, [float("inf")] * 24, "x"), (2005, [1.0, 2.0], "x"), (None, [1.0] * 24, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    got = {}
    for r in nearest.nearest(table.where("vec_id % 20 = 0"), table, 10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 900, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:10]
        found = sorted(got[q])
        assert [r for r, *_ in found] == list(range(1, 11))
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 450 and set(got) == set(range(0, 900, 20))
    few = table.where("vec_id < 4")
    assert nearest.nearest(few.where("vec_id = 0"), few, 10).count() == 3
    again = nearest.nearest(few.where("vec_id = 0").union(few.where("vec_id = 0")), few, 10)
    assert sorted(r["vec_id"] for r in again.collect()) == [1, 2, 3]
    assert nearest.nearest(few.where("false"), few.where("false"), 10).count() == 0
    assert nearest.nearest(few, few.withColumn("embedding", F.expr("slice(embedding, 1, 3)")), 10).count() == 0
