"""Allow or block web pages by their URLs.

Rules for hosts and paths decide first.  All other URLs are judged by logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs that belongs to this package.
"""

from __future__ import annotations

import csv
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
BUCKETS = 1 << 14
GRAMS = (3, 4, 5)

# Host and start of the path, and whether such pages are allowed.
HOST_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path begins ``path``; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def buckets(host: str, path: str) -> np.ndarray:
    """Hash buckets of the distinct character n-grams of a host and of a path."""
    grams = {part[i:i + n] for part in (f"h^{host}$", f"p{path}$") for n in GRAMS for i in range(max(1, len(part) - n + 1))}
    return np.array([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams])


def train(examples: list[tuple[str, str, bool]], rounds: int = 1500, decay: float = 1e-4) -> np.ndarray:
    """Weights per bucket, and the intercept last, for (host, path, blocked) examples."""
    x = np.zeros((len(examples), BUCKETS + 1))
    for row, (host, path, _) in zip(x, examples):
        found = buckets(host, path)
        row[found] = 1 / np.sqrt(len(found))
        row[-1] = 1
    y = np.array([blocked for *_, blocked in examples], float)
    weights = np.zeros(BUCKETS + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 4.0 * (x.T @ (p - y) / len(y) + decay * weights)
    return weights


def labelled_urls(file: Path = LABELLED_URLS) -> list[tuple[str, str, bool]]:
    """(host, path, blocked) for each row of the labelled table."""
    with open(file, encoding="utf-8", newline="") as rows:
        found = []
        for row in csv.DictReader(rows):
            host, slash, path = row["url"].partition("://")[2].partition("/")
            found.append((host, (slash + path).partition("?")[0], row["blocked"] == "1"))
        return found


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: dict[str, str], id: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, blocked_probability) for every row of ``pages``.

    The longest fitting rule gives the verdict, ``allow`` or ``block``; without
    one the model blocks from a probability of one half.  Null urls and urls
    without ``://`` have an empty host and path and are judged by the model like
    others.  Null ids and repeated rows are kept.  Other columns are ignored.
    """
    rows = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                found = np.unique(buckets(host, path))
                logits.append(weights[found].sum() / np.sqrt(len(found)) + weights[-1])
            p = 1 / (1 + np.exp(-np.array(logits, float)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, "blocked_probability"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, host string, path string, blocked_probability double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    table = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    verdict = F.coalesce(F.try_element_at(table, F.col("rule")), F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("rule", rule).select(F.col("id").alias(id), "host", "path", "rule", verdict.alias("verdict"),
                                                  "blocked_probability")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page of the pages table."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), train(labelled_urls()), HOST_RULES)
