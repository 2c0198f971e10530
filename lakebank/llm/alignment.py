"""How the tokens of two vocabularies line up over a corpus.

Both tokenizers cut the same bytes, so places where tokens of both end cut a
text into groups that say the same.  The two tokens that end a group are
linked.  Over all documents, a token of the second vocabulary has a best
partner: the token of the first that it is linked to most often.

Counting works out of memory.  Every block of documents writes its links as
compressed runs, one for each remainder of second-vocabulary ids, sorted by second
id, first id and document.  Runs of one remainder meet in tasks that merge a
bounded number of them with a heap and count every pair as it passes.  Since
pairs of one second id follow each other, the best partner is known as soon as
its last pair has passed.  Then each block streams through its own runs once
more and adds the counts to its documents.

Linked tokens end in the same bytes, so the shorter one is the end of the
longer one.  A token has at most as many ends as bytes: the number of different
pairs is bounded by the bytes of both vocabularies, whatever the corpus.  That
bounds the table of counts that every task gets.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakebank.llm.packing import TextTokenizer
from lakebank.llm.words import pack_integers, slices, unpack_integers
from lakebank.session import run_dir

# Remainders of second-vocabulary ids (frequent tokens have neighbouring ids), and runs that one task merges.
PARTS = 8
MERGED_RUNS = 128
BLOCK_BYTES = 4 << 20
SPACE = "▁"


class Vocabulary(NamedTuple):
    """Token bytes by id, their lengths, and the ids' decimal digits (padded with zero bytes)."""

    tokens: list[bytes]
    lengths: np.ndarray
    digits: np.ndarray


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    digits = np.array([str(i).encode() for i in range(len(tokens))])
    return Vocabulary(tokens, np.array([len(t) for t in tokens], np.int64), digits.view(np.uint8).reshape(len(tokens), -1))


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.first = TextTokenizer(byte_bpe, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        if not self.first.ranks:
            raise ValueError(f"{byte_bpe} holds no byte-level vocabulary")
        spelled = {i: token for token, i in self.first.ranks.items()}
        self.one = _vocabulary([spelled.get(i, b"") for i in range(1 + max(spelled))])
        self.two = _vocabulary([self._piece(i) for i in range(self.second.get_piece_size())])

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids in both vocabularies; none unless both spell a space and the text."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return nothing, nothing
        one, two = self.first.encode(" " + text), np.array(self.second.encode(text, num_threads=1), np.int64)
        body = b" " + text.encode()
        for ids, vocabulary in ((one, self.one), (two, self.two)):
            if b"".join(map(vocabulary.tokens.__getitem__, ids.tolist())) != body:
                return nothing, nothing
        return one.astype(np.int64), two


_loaded: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """One pair of tokenizers for each Python worker."""
    if paths not in _loaded:
        _loaded[paths] = Aligner(*paths)
    return _loaded[paths]


def _spell(one: np.ndarray, two: np.ndarray, group_one: np.ndarray, group_two: np.ndarray, aligner: Aligner) -> tuple[bytes, np.ndarray]:
    """The groups as text, such as ``1,2|3;4|5,6;``, and where each group ends in it."""
    n_one, n_two = (np.bincount(g, minlength=group_one[-1] + 1) for g in (group_one, group_two))
    ends = np.cumsum(n_one + n_two)
    place_one = np.arange(len(one)) + (np.cumsum(n_two) - n_two)[group_one]
    place_two = np.arange(len(two)) + np.cumsum(n_one)[group_two]
    width = max(aligner.one.digits.shape[1], aligner.two.digits.shape[1])
    text = np.zeros((len(one) + len(two), width + 1), np.uint8)
    for place, ids, digits in ((place_one, one, aligner.one.digits), (place_two, two, aligner.two.digits)):
        text[place, :digits.shape[1]] = digits[ids]
    text[:, -1] = ord(",")
    text[ends - n_two - 1, -1] = ord("|")
    text[ends - 1, -1] = ord(";")
    shown = text != 0
    return text[shown].tobytes(), np.cumsum(shown.sum(axis=1))[ends - 1]


def _align(texts: list[str | None], aligner: Aligner) -> tuple[list[np.ndarray | list], np.ndarray, np.ndarray]:
    """Per text (tokens of both kinds, groups, digest of the groups), and the links' (document, pair)."""
    encoded = [aligner.encode(t) for t in texts]
    n_one, n_two = (np.array([len(e[k]) for e in encoded]) for k in (0, 1))
    one, two = (np.concatenate([e[k] for e in encoded]) for k in (0, 1))
    n_groups, digests = np.zeros(len(texts), np.int64), [""] * len(texts)
    if not len(one):
        return [n_one, n_two, n_groups, digests], one, one
    # Both kinds cover the same bytes, so ends can be compared over all texts at once.
    end_one, end_two = np.cumsum(aligner.one.lengths[one]), np.cumsum(aligner.two.lengths[two])
    ends, last_one, last_two = np.intersect1d(end_one, end_two, assume_unique=True, return_indices=True)
    document = np.repeat(np.arange(len(texts)), n_one)[last_one]
    n_groups = np.bincount(document, minlength=len(texts))
    text, stops = _spell(one, two, np.searchsorted(ends, end_one), np.searchsorted(ends, end_two), aligner)
    done = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(n_groups)])]
    for i in np.flatnonzero(n_groups):
        digests[i] = hashlib.sha256(text[done[i]:done[i + 1] - 1]).hexdigest()
    return [n_one, n_two, n_groups, digests], document, two[last_two] << 32 | one[last_one]


def _write_runs(document: np.ndarray, pair: np.ndarray) -> list[bytes]:
    """One compressed run for each remainder of second ids: pairs, and for each its documents and their links."""
    part = (pair >> 32) % PARTS
    order = np.lexsort((document, pair, part))
    document, pair, part = document[order], pair[order], part[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(pair)), bool), (pair[1:] != pair[:-1]) | (document[1:] != document[:-1])]))
    times = np.diff(np.append(new, len(pair)))
    document, pair = document[new], pair[new]
    cuts = np.searchsorted(part[new], np.arange(PARTS + 1))
    pack = zstandard.ZstdCompressor().compress
    return [pack(np.int64(b - a).tobytes() + pack_integers(pair[a:b]) + pack_integers(document[a:b].astype(np.int32)) +
                 pack_integers(times[a:b].astype(np.int32))) for a, b in zip(cuts, cuts[1:])]


def _read_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs, documents and links of a run, in the order of pairs."""
    data = zstandard.ZstdDecompressor().decompress(run)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    pairs, documents = 8 + 8 * n, 8 + 12 * n
    return (unpack_integers(data[8:pairs], np.int64), unpack_integers(data[pairs:documents], np.int32),
            unpack_integers(data[documents:], np.int32))


def _counted(run: bytes) -> Iterator[tuple[int, int]]:
    """A run's pairs in order, each with its number of links."""
    pair, _, times = _read_run(run)
    heads = np.flatnonzero(np.concatenate([np.ones(min(1, len(pair)), bool), pair[1:] != pair[:-1]]))
    return zip(pair[heads].tolist(), np.add.reduceat(times, heads, dtype=np.int64).tolist() if len(heads) else [])


def _merge_runs(table: pa.Table) -> pa.Table:
    """Counts the links of every pair over a bounded number of runs."""
    pairs, counts = [], []
    for pair, n in heapq.merge(*(_counted(run.as_py()) for run in table.column("run"))):
        if pairs and pairs[-1] == pair:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "n": pa.array(counts, pa.int64())})


def aligned_blocks(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """(block, documents, runs): documents in blocks, with their tokens and groups, and the runs of their links."""
    fields = "n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(byte_bpe, pieces), 0
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                columns, document, pair = _align(part.column("text").to_pylist(), aligner)
                rows = pa.StructArray.from_arrays([part.column("id"), *map(pa.array, columns)],
                                                  ["id", "n_a", "n_b", "n_groups", "groups_sha256"])
                runs = _write_runs(document, pair)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId() << 32 | number]),
                     pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([runs], pa.list_(pa.binary()))],
                    ["block", "documents", "runs"])
                number += 1

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(align, f"block long, documents array<struct<id: {id_type}, {fields}>>, runs array<binary>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, n, best): the links of each pair over all documents, and whether no other ``a`` is linked to ``b`` more often."""
    runs = blocks.select("block", F.posexplode("runs").alias("part", "run"))
    merges = F.lit(1 + blocks.count() // MERGED_RUNS)
    merged = (runs.groupBy("part", F.pmod(F.xxhash64("block"), merges).alias("merge"))
              .applyInArrow(_merge_runs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    counts = merged.select(F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("a"), F.shiftright("pair", 32).cast("int").alias("b"), "n")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents, and token pairs as in :func:`pair_counts`, for two vocabulary files.

    ``byte_bpe`` is a byte-level vocabulary of the tokenizers library,
    ``pieces`` a sentencepiece model.  Per document: (id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256), where ``n_best`` counts links to
    a best partner, and ``count_sum`` adds up how often each link's pair is
    linked in the whole corpus.

    Null and empty texts have no tokens, and neither have texts that a
    vocabulary doesn't spell exactly (such as those with U+2581); all their
    numbers are 0 and the digest is empty.  Special tokens inside texts are
    plain text.  Null ids and repeated rows are kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    path = run_dir(spark, "alignment")
    aligned_blocks(rows, byte_bpe, pieces).write.parquet(path)
    blocks = spark.read.parquet(path)
    counts = pair_counts(blocks)
    # As many rows at most as both vocabularies have bytes.
    known = counts.select((F.shiftleft(F.col("b").cast("long"), 32) + F.col("a")).alias("pair"), "n", "best").orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([known.column(c).to_numpy() for c in ("pair", "n", "best")])

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            for documents, runs in zip(batch.column("documents"), batch.column("runs")):
                found = documents.values
                sums = np.zeros((3, len(found)), np.int64)
                for run in runs:
                    pair, document, times = _read_run(run.as_py())
                    at = np.searchsorted(pairs, pair)
                    for total, each in zip(sums, (times, times * best[at], times * n[at])):
                        np.add.at(total, document, each)
                yield pa.RecordBatch.from_arrays(
                    [*(found.field(c) for c in ("id", "n_a", "n_b", "n_groups")), *map(pa.array, sums), found.field("groups_sha256")],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    longs = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    schema = T.StructType([rows.schema["id"], *longs, T.StructField("groups_sha256", T.StringType())])
    return blocks.select("documents", "runs").mapInArrow(contribute, schema).withColumnRenamed("id", id), counts


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    ``tokenizer_dir`` (or the environment variable ``TOKENIZER_DIR``) holds
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokenizers(docs, *(os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))[0]
