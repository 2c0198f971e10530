"""Personal data against plain regular expressions; all names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lakebank.llm import personal


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def expected(text):
    size = lambda m: len(re.sub("[^0-9]", "", m))
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= size(m) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, ok) in enumerate(rules)
                  for m in re.finditer(pattern, text or "") if ok(m[0]))


def test_base_spans(spark, sf001):
    # Random text from the characters that the patterns care about.
    draw = random.Random(5)
    texts = ["".join(draw.choices(chars, k=draw.randint(0, 60))) for _ in range(4000)
             for chars in ("0123456789 -", "01. 2", "a@b.-_% ", "+01 ()-.", "é4 1.+@-")]
    texts += [None, "x é +1 (573) 555-5744 ü a@b.de", " 1.2.3.4;" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(8)
    got = rows.select("i", personal.base_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for row in got:
        assert list(map(tuple, row["spans"])) == expected(texts[row["i"]]), texts[row["i"]][:100]


def test_long_texts(spark):
    texts = {"a" * 300_000: 0, "1" * 300_000: 0, "a." * 100_000 + "@b": 0, "4242 4242 4242 4242 " * 2000: 0, "a@b" + ".c" * 100_000: 1,
             "4242 4242 4242 4242, " * 2000: 2000}
    rows = spark.createDataFrame(list(texts.items()), "text string, n int")
    assert rows.where(F.size(personal.base_spans(F.col("text"))) != F.col("n")).count() == 0


@pytest.fixture(scope="module")
def labelled():
    """Texts with the span that should be added, or none."""
    draw = random.Random(7)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = []
    for i in range(300):
        phone = draw.choice([f"({draw.randint(200, 999)}) 555-{number(4)}", f"0{draw.randint(30, 89)} {number(4)} {number(4)}"])
        rows += [(f"please {draw.choice(['call', 'phone', 'fax'])} {phone} today", phone),
                 (f"order no {number(3)}-{number(3)}-{number(3)} was sent", None), (f"measured {draw.randint(1, 999)} {number(3)} {number(3)} cells", None),
                 (f"on 2026-11-{10 + i % 20} 12:30 nothing", None), (f"mail user{i}@example.com or call +1 573 555 {number(4)}", None)]
        hidden = f"user{i} [at] example [dot] org"
        rows.append((f"write to {hidden} soon", hidden))
    return rows


def test_added_spans(spark, labelled):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(labelled)], "doc_id int, text string, base string")
    right = wrong = missed = 0
    for row in personal.find_personal_data(docs.repartition(4)).collect():
        text, span = labelled[row["doc_id"]]
        got = {text[s["start"]:s["end"]] for s in row["added"]}
        right += span in got
        missed += span is not None and span not in got
        wrong += len(got - {span})
        assert not any(a["start"] < b["end"] and b["start"] < a["end"] for a in row["added"] for b in row["base"])
    assert right >= 0.95 * (right + missed) and wrong <= 0.02 * right


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert personal.find_personal_data(docs).count() == 0
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id int, text string")
    assert sorted(map(repr, map(tuple, personal.find_personal_data(docs).collect()))) == ["(1, [], [])", "(1, [], [])", "(None, [], [])"]
