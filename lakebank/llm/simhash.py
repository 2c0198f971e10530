"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text becomes one 64-bit fingerprint.  Distinct fingerprints are dealt to
the leaves of vantage-point trees: each inner node holds a vantage point and a
radius, and a fingerprint lives inside or outside that ball.  A fingerprint so
near the ball's surface that a partner may lie on the other side is also sent
there as a visitor; the triangle inequality rules out all other leaves.  Inside
a leaf, pairs are compared exactly.

A pair that differs in at most ``d`` bits differs in at most ``d / parts`` bits
within one of ``parts`` equal stretches of the fingerprint.  One tree per
stretch therefore finds every pair with a far smaller search radius than a tree
over all 64 bits, and keeps the number of visitors low.  Trees grow with the
number of fingerprints, until a leaf holds a single value of its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank.llm.exact import row_key
from lakebank.llm.words import slices
from lakebank.operators.graph import connected_components
from lakebank.session import shared_dir

SEED = 42
LEAF_SIZE = 1024
# So many bits of a stretch at most: the driver holds one count for each of its values.
MAX_WIDTH = 16
TRIED_POINTS = 16


class Tree(NamedTuple):
    """Inner node ``i`` has the children ``2 i + 1`` (inside its ball) and ``2 i + 2``."""

    shift: int
    width: int
    points: np.ndarray
    radii: np.ndarray


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits set in over half of the hashes of all ``shingle``-word sequences, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    count = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)):] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in spans])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """(id, print): the fingerprint of each row's text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = [fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0
                          for t in part.column("text").cast(pa.large_binary())]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def stretches(parts: int) -> list[tuple[int, int]]:
    """(shift, width) of ``parts`` equal stretches of a fingerprint."""
    bounds = [64 * i // parts for i in range(parts + 1)]
    return [(start, end - start) for start, end in zip(bounds, bounds[1:])]


def count_values(prints: DataFrame, parts: int) -> list[np.ndarray]:
    """How many of the prints have each value of each stretch."""
    values = [F.struct(F.lit(k).alias("k"), F.shiftrightunsigned("print", shift).bitwiseAND((1 << width) - 1).alias("value"))
              for k, (shift, width) in enumerate(stretches(parts))]
    found = prints.select(F.inline(F.array(*values))).groupBy("k", "value").count().toPandas()
    counts = [np.zeros(1 << width, np.int64) for _, width in stretches(parts)]
    for k, rows in found.groupby("k"):
        counts[k][rows["value"]] = rows["count"]
    return counts


def build_trees(counts: list[np.ndarray], depth: int) -> list[Tree]:
    """One full tree of ``depth`` levels per stretch, with balls that halve the prints below each node."""
    trees = []
    rng = np.random.default_rng(SEED)
    for (shift, width), count in zip(stretches(len(counts)), counts):
        points, radii = np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int16)
        below = {0: np.flatnonzero(count).astype(np.uint64)}
        for node in range(2**depth - 1):
            here = below.pop(node)
            tries = rng.integers(0, 2**width, TRIED_POINTS, dtype=np.uint64)
            d = _distance(here[:, None], tries)
            # Prints at each distance from each point, then those inside each radius.
            cells = (d + np.arange(TRIED_POINTS) * (width + 1)).ravel()
            inside = np.bincount(cells, np.repeat(count[here], TRIED_POINTS), TRIED_POINTS * (width + 1))
            inside = inside.reshape(TRIED_POINTS, -1).cumsum(axis=1)
            best, radius = np.unravel_index(np.abs(2 * inside - count[here].sum()).argmin(), inside.shape)
            points[node], radii[node] = tries[best], radius + 1
            left = d[:, best] <= radius
            below[2 * node + 1], below[2 * node + 2] = here[left], here[~left]
        trees.append(Tree(shift, width, points, radii))
    return trees


def leaves(tree: Tree, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, leaf, lives there) for the home leaf of each print and the leaves that it must visit.

    A print that lives inside a ball visits the outside where a partner may be;
    the partner doesn't come the other way, so that each pair meets once.
    """
    values = (prints >> np.uint64(tree.shift)) & np.uint64(2**tree.width - 1)
    row, node, home = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    while len(tree.points) and len(row) and node[0] < len(tree.points):
        d, r = _distance(values[row], tree.points[node]), tree.radii[node]
        inside = d < r
        left = np.where(home, inside, d < r + reach)
        right = np.where(home, ~inside, d >= r - reach)
        cross = home & inside & (d >= r - reach)
        row, node, home = (np.concatenate(x) for x in (
            (row[left], row[right], row[cross]),
            (2 * node[left] + 1, 2 * node[right] + 2, 2 * node[cross] + 2),
            (home[left], home[right], np.zeros(int(cross.sum()), bool))))
    return row, node - len(tree.points), home


class Shards(NamedTuple):
    """Value ``v`` of a tree's stretch goes to the leaves ``leaf[first[v]:first[v + 1]]`` and lives where ``home`` says so."""

    tree: Tree
    first: np.ndarray
    leaf: np.ndarray
    home: np.ndarray


def plan_shards(tree: Tree, reach: int) -> Shards:
    """The leaves of every value of a stretch, without visits to leaves where no value is within ``reach``."""
    values = np.arange(1 << tree.width, dtype=np.uint64)
    row, leaf, home = leaves(tree, values << np.uint64(tree.shift), reach)
    lives = np.empty(len(values), np.int64)
    lives[row[home]] = leaf[home]
    useful = home.copy()
    for step in np.flatnonzero(np.bitwise_count(values) <= reach):
        useful |= lives[row ^ step] == leaf
    kept = np.flatnonzero(useful)
    kept = kept[np.argsort(row[kept], kind="stable")]
    return Shards(tree, np.searchsorted(row[kept], np.arange(len(values) + 1)), leaf[kept].astype(np.int32), home[kept])


def deal(shards: Shards, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, leaf, lives there) for each leaf that a print goes to."""
    value = (prints >> np.uint64(shards.tree.shift)) & np.uint64(2**shards.tree.width - 1)
    begin, stop = shards.first[value], shards.first[value + np.uint64(1)]
    row = np.repeat(np.arange(len(prints)), stop - begin)
    at = np.arange(len(row)) + np.repeat(stop - np.cumsum(stop - begin), stop - begin)
    return row, shards.leaf[at], shards.home[at]


def link_leaf(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all prints of a leaf which are connected by near pairs, fewer than there are prints."""
    living = prints[home]
    near, met = np.zeros(len(prints), bool), np.zeros(len(living), np.int64)
    step = max(1, (1 << 22) // max(1, len(living)))
    for a in range(0, len(prints), step):
        close = _distance(prints[a:a + step, None], living[None, :]) <= max_bits
        near[a:a + step] = close.sum(axis=1) > home[a:a + step]
        met += close.sum(axis=0)
    rest = np.unique(np.concatenate([prints[near], living[met > 1]]))
    sources, targets = [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            close = _distance(rest, x) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                sources.append(np.full(len(found), x))
                targets.append(found)
                queue.extend(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def near_links(prints: DataFrame, max_bits: int, parts: int) -> DataFrame:
    """(src, dst): links between distinct prints, enough to connect every pair within ``max_bits``."""
    width = max(width for _, width in stretches(parts))
    if width > MAX_WIDTH:
        raise ValueError(f"{parts} parts are too few: a stretch may have {MAX_WIDTH} bits")
    counts = count_values(prints, parts)
    depth = min(width, max(0, int(np.ceil(np.log2(max(1, counts[0].sum()) / LEAF_SIZE)))))
    plans = [plan_shards(tree, max_bits // parts) for tree in build_trees(counts, depth)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for k, shards in enumerate(plans):
                row, leaf, home = deal(shards, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf + np.int64(k << 32)), pa.array(values[row].view(np.int64)), pa.array(home)],
                    ["leaf", "print", "home"])

    def search(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy().view(np.uint64)
        a, b = link_leaf(values, table.column("home").to_numpy(), max_bits)
        return pa.table({"src": a.view(np.int64), "dst": b.view(np.int64)})

    dealt = prints.mapInArrow(visit, "leaf long, print long, home boolean")
    return dealt.groupBy("leaf").applyInArrow(search, "src long, dst long")


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4,
                parts: int = 4) -> DataFrame:
    """(id, fingerprint, component_id): groups of documents linked by near fingerprints.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over links.

    Null and wordless texts have the fingerprint zero and are linked like any
    other.  Texts of fewer than ``shingle`` words are one shingle.  A row with a
    null id belongs to its group but never names it.  Repeated rows are returned
    as often as they occur.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id, text, shingle).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    parents = connected_components(near_links(distinct.select("print"), max_bits, parts))
    groups = distinct.join(parents.select(F.col("node").alias("print"), "component"), "print", "left")
    # Both sides of the next join are stored, so that a component that holds most fingerprints can be split over tasks.
    groups = groups.withColumn("component", F.coalesce("component", "print")).checkpoint()
    names = groups.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    named = groups.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns.

    The smallest id stays, and a row without an id only if its group has none.
    Rows that agree in id and text are one document.
    """
    key = row_key(F.col(id), F.col(text))
    ranked = docs.select(F.struct(F.col(id).isNull().alias("lone"), F.col(id).alias("id"), key.alias("key")).alias("rank"),
                         F.col(text).alias("text"))
    kept = near_copies(ranked, "rank", "text", shingle, max_bits).select(F.col("component_id.key").alias("__key")).distinct()
    # The join leaves rows of one key together, so dropping repeated ones moves nothing again.
    return docs.withColumn("__key", key).join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies in the documents table: four-word shingles, at most four differing bits."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), shingle=4, max_bits=4)
