"""Packing tokenised documents into training sequences of a fixed length.

Documents become pieces of at most one sequence each.  Pieces are dealt by a
hash of their identity to shards of a bounded size, and every shard fills its
sequences by vector best-fit: a sequence has capacities for tokens, documents
and attention cost, and the next piece is the one that leaves the smallest
weighted norm of residual capacities among those that fit under every one.

A piece's demands follow from its length alone, so a shard's work depends on
the number of distinct lengths: a filling that fits is repeated for as many
sequences as there are pieces for it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakebank.llm.words import slices

SHARD_PIECES = 250_000
# Bound on the token ids of a shard when they are carried along; ids take four bytes.
SHARD_BYTES = 128 << 20
PIECE_FIELDS = "piece int, start long, length long, ids binary"

# The split pattern of byte-level BPE vocabularies whose file asks for the built-in one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """A byte-level BPE's tokens as bytes with their ids, if ids follow the order of the merges."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model["type"] == "BPE" and not spec.get("normalizer") and not model.get("ignore_merges")
    if not plain or (before.get("type"), before.get("use_regex"), before.get("add_prefix_space")) != ("ByteLevel", True, False):
        return None
    # Bytes that print stand for themselves in the file; the others are written as the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [model["vocab"].get(m) for m in merged] != list(range(256, 256 + len(merged))):
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class TextTokenizer:
    """Token ids of whole texts for a vocabulary file of the tokenizers library.

    Where the file allows it, tiktoken encodes with the same vocabulary, which
    gives the same ids several times faster.  Texts that hold an added token's
    own characters go through the tokenizers library, unless these are to be
    read as ``plain`` text; so do texts that the split pattern's engine refuses.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = merge_ranks(spec)
        self.fast = self.ranks and tiktoken.Encoding("fast", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.added = [] if plain else [t["content"] for t in spec["added_tokens"]]

    def encode(self, text: str) -> np.ndarray:
        if self.fast and not any(t in text for t in self.added):
            try:
                return self.fast.encode_to_numpy(text)
            except ValueError:  # white space without end, about a million characters
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (nulls are empty), each followed by ``end_id``, and where each text begins."""
        end = np.array([end_id], np.uint32)
        parts = [x for t in texts.to_pylist() for x in (self.encode(t or ""), end)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.concatenate([[0], np.cumsum(sizes)[1::2]])
        return np.concatenate(parts).astype("<u4"), starts


_loaded: dict[str, TextTokenizer] = {}


def _tokenizer(path: str) -> TextTokenizer:
    """One tokenizer for each Python worker."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", max_tokens: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """(id, piece, start, length, ids): every document's token ids, cut into pieces of at most ``max_tokens``.

    Each document ends with ``end_id``.  Only documents longer than
    ``max_tokens`` are cut; all their pieces but the first are full.  ``ids``
    holds unsigned 32-bit little-endian numbers.

    A null or empty text is one piece with ``end_id`` alone.  Null ids and
    repeated rows are kept as they are.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = words.documents(part.column("text"), end_id)
                total = np.diff(starts)
                pieces = -(-total // max_tokens)
                row = np.repeat(np.arange(len(total)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = total[row] - (pieces[row] - 1 - number) * max_tokens
                begins = np.maximum(ends - max_tokens, 0)
                places = np.concatenate([[0], np.cumsum(ends - begins)]) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(places.astype(np.int64)),
                                                                          pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(begins, pa.int64()),
                     pa.array(ends - begins, pa.int64()), data.cast(pa.binary())],
                    ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE_FIELDS}").withColumnRenamed("id", id)


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: int,
             weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, given the pieces' lengths.

    A piece of length ``n`` takes ``n`` tokens, one document and ``n * n``
    attention cost (tokens attend within their own document).
    """
    order = np.argsort(-lengths, kind="stable")
    sizes, first, left = np.unique(-lengths[order], return_index=True, return_counts=True)
    demands = np.stack([-sizes, np.ones_like(sizes), sizes * sizes], axis=1).astype(np.float64)
    capacity = np.array([max_tokens, max_documents, max_attention], np.float64)
    if len(demands) and (demands > capacity).any():
        raise ValueError("a piece is larger than a whole sequence")
    used = np.zeros_like(left)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    scale, count = np.array(weights) / capacity**2, 0
    while (left > 0).any():
        room, chosen, free = capacity.copy(), [], left.copy()
        while True:
            fits = np.flatnonzero((free > 0) & (demands <= room).all(axis=1))
            if not len(fits):
                break
            best = fits[np.argmin((room - demands[fits])**2 @ scale)]
            chosen.append(best)
            free[best] -= 1
            room -= demands[best]
        kinds, each = np.unique(chosen, return_counts=True)
        times = int((left[kinds] // each).min())
        at = 0
        for k, n in zip(kinds, each):
            members = order[first[k] + used[k]:first[k] + used[k] + n * times].reshape(times, n)
            sequence[members] = count + np.arange(times)[:, None]
            offset[members] = at + np.arange(n) * lengths[members[0, 0]]
            at += n * lengths[members[0, 0]]
            used[k] += n * times
            left[k] -= n * times
        count += times
    return sequence, offset


def pack(pieces: DataFrame, shards: int, keys: tuple[str, ...], max_tokens: int = 1024, max_documents: int = 1024,
         max_attention: int = 1024 * 1024, weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """``pieces`` with the added columns ``sequence_id`` and ``offset``; needs a column ``length``.

    ``keys`` identify a piece and decide its shard and its place among pieces
    of the same length.  All columns of ``pieces`` are carried along, whatever
    their names, except that columns called ``sequence_id``, ``offset`` or
    ``shard`` are replaced.  An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "shard")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def fill(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        table = table.drop_columns(["shard"])
        # Only lengths are put in order: token ids would double the memory.
        order = pc.sort_indices(table.select(list(keys)), sort_keys=[(k, "ascending") for k in keys]).to_numpy()
        lengths = table.column("length").to_numpy().astype(np.int64)[order]
        sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
        sequence[order], offset[order] = best_fit(lengths, max_tokens, max_documents, max_attention, weights)
        return table.append_column("sequence_id", pa.array(sequence * shards + shard)).append_column("offset", pa.array(offset))

    return (pieces.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("long"))
            .groupBy("shard").applyInArrow(fill, schema))


def shard_count(docs: DataFrame, text: str = "text", max_tokens: int = 1024, with_ids: bool = False) -> int:
    """Enough shards that none holds many more than ``SHARD_PIECES`` pieces (a token has at least one byte).

    With token ids, a shard also holds no more than about ``SHARD_BYTES`` of them.
    """
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    pieces, tokens = n + (size or 0) // max_tokens, n + (size or 0)
    return 1 + max(pieces // SHARD_PIECES, 4 * tokens // SHARD_BYTES if with_ids else 0)


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", max_tokens: int = 1024,
                   end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Every piece of ``docs`` with its place in a training sequence.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset) and, on
    request, the pieces' token ids.  Cases: see :func:`token_pieces`.
    """
    pieces = token_pieces(docs, tokenizer, id, text, max_tokens, end_id).withColumn("ids_crc32", F.crc32("ids"))
    columns = [id, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    if not with_ids:
        pieces = pieces.drop("ids")
    packed = pack(pieces, shard_count(docs, text, max_tokens, with_ids), (id, "piece"), max_tokens, max_tokens, max_tokens**2)
    return packed.select(columns)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens.

    ``tokenizer_dir`` (or the environment variable ``TOKENIZER_DIR``) holds ``byte_bpe_50k.json``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path, with_ids=False)
