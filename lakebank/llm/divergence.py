"""How far the sources of a language differ in the terms that they use.

Terms are dealt to blocks by a hash.  In a block, every source has a segment
tree over the block's term ids whose leaves are the source's counts.  Trees
are built level by level for all sources at once, and equal subtrees become
one node.  Two sources are compared by walking both trees together: a pair of
nodes that comes up many times is followed once and counted as often as it came
up, so the long stretches of terms that neither source uses cost next to
nothing.  Blocks add up, so no task holds the whole vocabulary.

All arithmetic is on whole numbers.  A term that occurs ``c`` times in a source
with ``n`` occurrences of ``v`` kept terms has the smoothed share
``1 + floor(10**9 * (c + 2) / (n + 2 * v))``, and two shares ``p`` and ``q``
differ by ``floor((p - q)**2 / (p + q))``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebank.llm.words import slices, split, text_bytes
from lakebank.session import run_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Bounds on the terms of a block, and on its terms times its sources.
BLOCK_TERMS = 1 << 12
BLOCK_COUNTS = 1 << 22
NO_TERM = -1

# Terms are runs of ASCII letters and characters beyond ASCII; only A-Z change case.
LETTERS = np.zeros(256, bool)
LETTERS[0x80:] = True
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = True
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) of a table (lang, source, text) without nulls."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(*text_bytes(part.column("text")), ~LETTERS)
                if not len(words.starts):
                    continue
                ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
                letters = FOLDED[words.data[LETTERS[words.data]]]
                terms = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                              [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
                term, size = terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                in_document, times = np.unique(np.repeat(np.arange(part.num_rows), np.diff(words.first)) * size + term,
                                               return_counts=True)
                document, term = np.divmod(in_document, size)
                found, at = np.unique(group[document] * size + term, return_inverse=True)
                group, term = np.divmod(found, size)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                     source.dictionary.take(pa.array(group % len(source.dictionary))),
                     terms.dictionary.take(pa.array(term)).cast(pa.binary()).cast(pa.string()),
                     pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))],
                    ["lang", "source", "term", "n", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, exact for totals up to 9 * 10**15 (long division by thousands)."""
    whole = total + 2 * terms
    result, rest = np.divmod(count + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def grow_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, whose width is a power of two, with equal subtrees shared.

    Returns each row's root, the left and right children of every node from the
    level above the leaves upwards, and the counts that the leaves stand for.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    size = len(values)
    while nodes.shape[1] > 1:
        both, at = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.divmod(both, size))
        nodes, size = at.reshape(len(counts), -1), len(both)
    return nodes[:, 0], levels, values


def compare_trees(counts: np.ndarray, totals: np.ndarray, terms: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The summed differences between rows ``first[i]`` and ``second[i]`` of ``counts``, for all ``i``.

    Every pair of trees is walked from the roots down; a pair of nodes met more
    than once on a level is kept once, with the number of times.
    """
    roots, levels, values = grow_trees(counts)
    out = np.zeros(len(first), np.int64)
    step = max(1, BLOCK_COUNTS // counts.shape[1])
    for a in range(0, len(first), step):
        one, two = first[a:a + step], second[a:a + step]
        pair, x, y, times = np.arange(len(one)), roots[one], roots[two], np.ones(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            left, right = levels[level]
            below = len(levels[level - 1][0]) if level else len(values)
            key = np.concatenate([(pair * below + left[x]) * below + left[y], (pair * below + right[x]) * below + right[y]])
            met, at = np.unique(key, return_inverse=True)
            times = np.bincount(at, np.concatenate([times, times])).astype(np.int64)
            rest, y = np.divmod(met, below)
            pair, x = np.divmod(rest, below)
        cost = difference(share(values[x], totals[one[pair]], terms), share(values[y], totals[two[pair]], terms))
        cost[values[x] == NO_TERM] = 0
        np.add.at(out, a + pair, cost * times)
    return out


def _block_rows(block: pa.Table, top_terms: int) -> pa.Table:
    """One block's part of every comparison, and each source's leading terms within the block.

    Rows without a term name the sources of the language with their totals.
    """
    heads = block.filter(pc.is_null(block.column("term"))).sort_by("source")
    lang, terms_of_lang = heads.column("lang")[0], heads.column("terms")[0].as_py()
    sources = heads.column("source").combine_chunks()
    totals = heads.column("n").to_numpy()
    rows = block.filter(pc.is_valid(block.column("term")))
    terms = pc.unique(rows.column("term"))
    terms = terms.take(pc.sort_indices(terms))
    counts = np.zeros((len(sources), 1 << max(0, len(terms) - 1).bit_length()), np.int64)
    counts[pc.index_in(rows.column("source"), sources).to_numpy(), pc.index_in(rows.column("term"), terms).to_numpy()] = \
        rows.column("n").to_numpy()
    counts[:, len(terms):] = NO_TERM

    first, second = np.triu_indices(len(sources), 1)
    value = compare_trees(counts, totals, terms_of_lang, first, second) if len(terms) else np.zeros(len(first), np.int64)
    out = [(np.concatenate([first, second]), sources.take(pa.array(np.concatenate([second, first]))), "pair", np.tile(value, 2))]
    counts = counts[:, :len(terms)]
    if len(terms):
        usual = share(counts.sum(axis=0), totals.sum(), terms_of_lang)
        for i, row in enumerate(counts):
            own = share(row, totals[i], terms_of_lang)
            at = np.flatnonzero((row > 0) & (own > usual))
            cost = difference(own[at], usual[at])
            best = np.argsort(-cost, kind="stable")[:top_terms]
            out.append((np.full(len(best), i), terms.take(pa.array(at[best])), "term", cost[best]))
    return pa.concat_tables(pa.table({
        "lang": pa.repeat(lang, len(value)), "source": sources.take(pa.array(source)), "part": pa.repeat(part, len(value)),
        "item": item, "value": pa.array(value, pa.int64())}) for source, item, part, value in out)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Terms count if at least ``min_documents`` documents of the language have
    them.  Part ``pair`` compares a source with every other one of its language
    over all terms; part ``term`` lists the ``top_terms`` terms that it uses
    more than the language as a whole.  ``rank`` goes by falling value, then by item.

    Null texts, languages and sources count as empty strings, which form groups
    of their own.  A source without terms is compared too; without any term in
    the language all differences are 0.  Repeated rows count as documents of
    their own.  Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    by_term = Window.partitionBy("lang", "term")
    path = run_dir(docs.sparkSession, "terms")
    (term_counts(rows).withColumn("documents", F.sum("documents").over(by_term)).where(F.col("documents") >= min_documents)
     .select("lang", "source", "term", "n", (F.col("source") == F.min("source").over(by_term)).alias("first")).write.parquet(path))
    kept = docs.sparkSession.read.parquet(path)

    terms = kept.groupBy("lang").agg(F.count_if("first").alias("terms"))
    groups = rows.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(terms, "lang", "left").select(
        "lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms"))
    # One number of blocks for all languages spares the counts a join.
    sources, most = langs.agg(F.max("sources"), F.max("terms")).first()
    blocks = 1 + (most or 0) // max(1, min(BLOCK_TERMS, BLOCK_COUNTS // (sources or 1)))
    heads = groups.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), F.coalesce("n", F.lit(0)).alias("n"), "terms")
    leaves = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "n",
                         F.lit(None).cast("long").alias("terms"))

    found = heads.union(leaves).groupBy("lang", "block").applyInArrow(
        lambda block: _block_rows(block, top_terms), "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The sources of the documents table compared within each language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
