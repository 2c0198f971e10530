"""Removal of word passages that repeat across documents.

Works like a generalised suffix tree over words, built in pieces:

* Every word position starts a suffix.  Suffixes are dealt to groups by a
  prefix of theirs: one word, or more words where that word begins more
  suffixes than one group may hold.  Each group is a subtree that fits in memory.
* Passages count from ``min_words`` words on, so a subtree is only needed down to
  that depth, and a suffix is represented by a hash of its first ``min_words``
  words.  Suffixes with the same hash hang below the same deep node, and its
  first document is the one where the passage is kept.
* Runs of positions below deep nodes join into the maximal repeated passages of
  a document.

Only positions whose passage isn't already repeated within the same slice of
input are shuffled, so a passage that a third of all documents share reaches
its group once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank.llm.words import (hash_windows, hash_words, mix, pack_integers, slices, split, text_bytes,
                                unpack_integers)

MIN_WORDS = 13
GROUP_SUFFIXES = 1 << 21
FIRST_WORDS = 1 << 12


class Prefixes(NamedTuple):
    """How suffixes are dealt: by a hash bucket of the first word, then over ``spread`` groups by ``words`` words."""

    group: np.ndarray
    spread: np.ndarray
    words: np.ndarray
    groups: int


def plan_prefixes(rows: DataFrame, min_words: int, group_suffixes: int) -> Prefixes:
    """Counts suffixes by first word over all documents and gives frequent first words longer prefixes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FIRST_WORDS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(*text_bytes(part.column("text")))
                total += np.bincount(hash_words(words) % np.uint64(FIRST_WORDS), minlength=FIRST_WORDS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FIRST_WORDS)), pa.array(total)], ["bucket", "n"])

    found = rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FIRST_WORDS, np.int64)
    counts[found["bucket"]] = found["n"]
    spread = np.maximum(1, -(-2 * counts // group_suffixes))
    spread[counts <= group_suffixes] = 1
    words = np.clip(1 + np.ceil(np.log2(spread) / 5).astype(np.int64), 1, min_words)
    # Rare first words share a group.
    small = spread == 1
    filled = np.cumsum(np.where(small, counts, 0)) // group_suffixes
    shared = int(filled[-1]) + 1
    group = np.where(small, filled, shared + np.cumsum(np.where(small, 0, spread)) - spread)
    return Prefixes(group, spread, words, shared + int(spread[~small].sum()))


def suffix_groups(hashes: np.ndarray, plan: Prefixes) -> np.ndarray:
    """The group of the suffix at each position that has enough words after it."""
    bucket = (hashes % np.uint64(FIRST_WORDS)).astype(np.int64)
    group, long = plan.group[bucket], plan.words[bucket]
    for length in np.unique(long[long > 1]):
        at = np.flatnonzero(long[:len(hashes) - length + 1] == length)
        prefix = hashes[at]
        for j in range(1, length):
            prefix = mix(prefix + hashes[at + j])
        group[at] += (prefix % plan.spread[bucket[at]].astype(np.uint64)).astype(np.int64)
    return group


def _first_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among the entries with the same key."""
    if not len(keys):
        return docs
    order = np.argsort(keys)
    key, doc = keys[order], docs[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(key))))
    return out


def _blocks(group: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns cut by group, in their order."""
    order = np.argsort(group.astype(np.uint16) if len(group) and group.max() < 1 << 16 else group, kind="stable")
    sorted_groups = group[order]
    cuts = np.flatnonzero(np.concatenate([[True], sorted_groups[1:] != sorted_groups[:-1]])) if len(order) else order
    columns = [c[order] for c in columns]
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        yield (int(sorted_groups[a]), *(c[a:b] for c in columns))


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(id, starts, ends): maximal runs of words covered by passages that start in a document with a smaller id.

    A passage is ``min_words`` words.  Documents without such a run have no row.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    plan = plan_prefixes(rows, min_words, group_suffixes)
    buckets = plan.groups

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(*text_bytes(part.column("text")))
                hashes = hash_words(words)
                counts = np.diff(words.first)
                row = np.repeat(np.arange(part.num_rows), counts)
                n = max(0, len(hashes) - min_words + 1)
                at = np.flatnonzero(row[:n] == row[len(row) - n:])
                keys, groups = hash_windows(hashes, min_words)[at], suffix_groups(hashes, plan)[at]
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[row[at]]
                places = (at - words.first[row[at]]).astype(np.int32)
                known = ids > _first_documents(keys, ids)
                out = [(g, pack_integers(d), pack_integers(p), k.tobytes())
                       for g, d, p, k in _blocks(groups[~known], ids[~known], places[~known], keys[~known])]
                # Negative groups hold positions that are already known to repeat, spread by document.
                out += [(-1 - g, pack_integers(d), pack_integers(p), None)
                        for g, d, p in _blocks(_bucket(ids[known], buckets), ids[known], places[known])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*out), _KINDS)] if out else [pa.array([], k) for k in _KINDS],
                    ["grp", "ids", "places", "hashes"])

    def deep_nodes(table: pa.Table) -> pa.Table:
        ids, places = _unpack(table)
        if table.column("grp")[0].as_py() >= 0:
            keys = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
            repeated = ids > _first_documents(keys, ids)
            ids, places = ids[repeated], places[repeated]
        out = [(g, pack_integers(d), pack_integers(p)) for g, d, p in _blocks(_bucket(ids, buckets), ids, places)]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else ([], [], []), _KINDS)], ["grp", "ids", "places"])

    def join_runs(table: pa.Table) -> pa.Table:
        ids, places = _unpack(table)
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + min_words)
        heads = np.flatnonzero(new)
        starts, ends = places[heads], places[np.append(heads[1:], len(ids)) - 1] + min_words
        owners, first = np.unique(ids[heads], return_index=True)
        offsets = pa.array(np.append(first, len(heads)), pa.int32())
        return pa.table({"id": owners, "starts": pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int32())),
                         "ends": pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32()))})

    dealt = rows.mapInArrow(suffixes, "grp long, ids binary, places binary, hashes binary")
    repeats = dealt.groupBy("grp").applyInArrow(deep_nodes, "grp long, ids binary, places binary")
    return repeats.groupBy("grp").applyInArrow(join_runs, "id long, starts array<int>, ends array<int>")


_KINDS = (pa.int64(), pa.binary(), pa.binary(), pa.binary())


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([unpack_integers(x, kind) for x in table.column(name).to_pylist()])
                 for name, kind in (("ids", np.int64), ("places", np.int32)))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(id, n_words, n_removed, kept_text, starts, ends) for every row of ``docs``.

    Removes each word covered by ``min_words`` consecutive words that also
    start in a document with a smaller id.  Words are separated by ASCII white
    space; ``kept_text`` has the remaining ones joined by single spaces.

    Null and empty texts have no words.  Rows with a null id keep all words and
    don't count for others.  Repetition within one document, or among rows with
    the same id, removes nothing.  Other columns are ignored.
    """
    found = repeated_passages(docs, id, text, min_words, group_suffixes)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    joined = rows.join(found.withColumnRenamed("id", "__of"), rows["id"] == F.col("__of"), "left").drop("__of")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                for body, starts, ends in zip(texts, part.column("starts").to_pylist(), part.column("ends").to_pylist()):
                    words = (body or b"").split()
                    n, kept = len(words), words
                    if starts:
                        kept = [w for a, b in zip([0, *ends], [*starts, n]) for w in words[a:b]]
                    out.append((n, n - len(kept), b" ".join(kept)))
                n, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string()), part.column("starts"), part.column("ends")],
                    ["id", "n_words", "n_removed", "kept_text", "starts", "ends"])

    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_text string, starts array<int>, "
                                  "ends array<int>").withColumnRenamed("id", id)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of each document after removing passages of 13 words that earlier documents have."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
