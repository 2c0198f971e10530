"""Language of documents and of the spans inside them.

Each word gets a score per language from byte n-grams learned on labelled
documents.  The script of a word (from Unicode ranges) rules out languages that
aren't written in it.  A Viterbi pass over the words of a document then picks
the best sequence of languages, where every switch costs a fixed penalty, so
short foreign names don't break a span but quoted passages form their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakebank.functions.draws import chosen
from lakebank.llm.words import Words, slices, split, text_bytes

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 5000
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
# Text that is worked on at once, and letters that are scored at once.
SLICE_BYTES = 2 << 20
SEGMENTS = 64
RUN_BYTES = 1 << 20
FOREIGN_SCRIPT = -50.0
SCRIPT_SHARE = 0.01

# First code points of Unicode blocks and the script that words beginning there are written in.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "symbols"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xD800, "symbols"), (0xF900, "han"), (0xFB00, "symbols"), (0x20000, "han"),
]
_FIRST = np.array([first for first, _ in SCRIPTS])

_LETTERS = np.zeros(256, bool)
_LETTERS[0x80:] = True
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1] = True
_LOWER = np.where(_LETTERS, np.arange(256), 0x20).astype(np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Model(NamedTuple):
    """``scores[b, l]``: log probability of n-gram bucket ``b`` in language ``l``; ``written[s, l]``: script use."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split(data, offsets, ~_LETTERS)


def _buckets(data: np.ndarray) -> np.ndarray:
    """For each byte, the bucket of the four bytes that begin just before it; other bytes than letters are blanks."""
    low = np.full(len(data) + 4, 0x20, np.uint32)
    low[1:-3] = _LOWER[data]
    grams = low[:-4] | low[1:-3] << 8 | low[2:-2] << 16 | low[3:-1] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _runs(words: Words) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of words of about :data:`RUN_BYTES`: first word, end, places of their letters and the n-gram bucket of each."""
    a = 0
    while a < len(words.starts):
        b = max(a + 1, int(np.searchsorted(words.ends, words.starts[a] + RUN_BYTES, side="right")))
        low, high = words.starts[a], words.ends[b - 1]
        # Words lie between bytes that count as blanks, just as both ends of the run do.
        inside = np.flatnonzero(_LETTERS[words.data[low:high]])
        yield a, b, inside + low, _buckets(words.data[low:high])[inside].astype(np.int64)
        a = b


def _scripts(words: Words) -> np.ndarray:
    """The row of :data:`SCRIPTS` for each word's first character."""
    at = np.minimum(words.starts[:, None] + np.arange(4), len(words.data) - 1)
    b = words.data[at].astype(np.int64)
    rest = b & 0x3F
    point = np.select(
        [b[:, 0] < 0xC0, b[:, 0] < 0xE0, b[:, 0] < 0xF0],
        [b[:, 0], (b[:, 0] & 0x1F) << 6 | rest[:, 1], (b[:, 0] & 0x0F) << 12 | rest[:, 1] << 6 | rest[:, 2]],
        (b[:, 0] & 0x07) << 18 | rest[:, 1] << 12 | rest[:, 2] << 6 | rest[:, 3])
    return np.searchsorted(_FIRST, point, side="right") - 1


def train(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id",
          sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learns n-gram and script frequencies from about ``sample_documents`` labelled rows of each language.

    Languages with fewer rows are learned from all of them.  The sample is
    chosen by a hash of the id (of the text if there is none), so it doesn't
    depend on how rows are stored.  N-grams are counted on the executors; the driver receives one
    count per language and bucket.  Rows without text or label are left out.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(id), F.when(F.col(id).isNull(), F.col(text))).alias("draw"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                names, codes = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
                words = _words(part.column("text"))
                if not len(words.starts):
                    continue
                code, scripts = np.repeat(codes, np.diff(words.first)), _scripts(words)
                for a, b, inside, grams in _runs(words):
                    run, sizes = code[a:b], (words.ends - words.starts)[a:b]
                    both = np.concatenate([np.repeat(run, sizes) * (BUCKETS + len(SCRIPTS)) + grams,
                                           run * (BUCKETS + len(SCRIPTS)) + BUCKETS + scripts[a:b]])
                    found, n = np.unique(both, return_counts=True)
                    lang_of, bucket = np.divmod(found, BUCKETS + len(SCRIPTS))
                    yield pa.RecordBatch.from_arrays([pa.array(names[lang_of]), pa.array(bucket), pa.array(n)],
                                                     ["lang", "bucket", "n"])

    sample = rows.join(F.broadcast(sizes), "lang").where(chosen(F.col("draw"), sample_documents / F.col("size")))
    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                 scripts >= SCRIPT_SHARE * scripts.sum(axis=0))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """(word, language): log likelihoods of whole words, with a handicap for languages of another script.

    Letters are scored a bounded run at a time, as each takes a number per language.
    """
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    for a, b, inside, grams in _runs(words):
        scores[a:b] = np.add.reduceat(model.scores[grams], np.searchsorted(inside, words.starts[a:b]), axis=0)
    written = model.written[_scripts(words)]
    return scores + np.where(written | ~written.any(axis=1, keepdims=True), 0, FOREIGN_SCRIPT).astype(np.float32)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through its document.

    All documents advance together, one word at a time, longest first.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, (counts[0] if len(counts) else 0) + 1), side="right")
    number = np.min_scalar_type(scores.shape[1])
    came = np.empty(scores.shape, number)
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=number)
    for t, n in enumerate(active):
        v = value[:n]
        top = v.argmax(axis=1)
        change = v[np.arange(n), top][:, None] - np.float32(penalty)
        switch = change > v
        came[begin[:n] + t] = np.where(switch, top[:, None].astype(number), own)
        value[:n] = np.where(switch, change, v) + scores[begin[:n] + t]
    path = np.empty(len(scores), number)
    state = value.argmax(axis=1).astype(number)
    for t in range(len(active) - 1, -1, -1):
        at = begin[:active[t]] + t
        path[at] = state[:active[t]]
        state[:active[t]] = came[at, state[:active[t]]]
    return path


def find_spans(texts: pa.Array, model: Model, penalty: float) -> np.ndarray:
    """Runs of words in one language as columns (text, language, first word, words, letters)."""
    words = _words(texts)
    if not len(words.starts) or not model.languages:
        return np.zeros((5, 0), np.int64)
    path = best_path(word_scores(words, model), words.first, penalty)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    heads = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (path[1:] != path[:-1])]))
    return np.stack([row[heads], path[heads], heads - words.first[row[heads]], np.diff(np.append(heads, len(row))),
                     np.add.reduceat(words.ends - words.starts, heads)])


def find_long_spans(texts: pa.Array, model: Model, penalty: float) -> np.ndarray:
    """:func:`find_spans` for a single long text, cut between words into segments.

    A bounded number of segments is worked on at once, side by side.
    """
    data, _ = text_bytes(texts)
    found, a, done = [np.zeros((5, 0), np.int64)], 0, 0
    while a < len(data):
        segments = []
        while a < len(data) and len(segments) < SEGMENTS:
            b = a + SLICE_BYTES // SEGMENTS
            while b < len(data) and _LETTERS[data[b]]:
                b += 1
            segments.append(data[a:b].tobytes())
            a = b
        spans = find_spans(pa.array(segments, pa.large_binary()), model, penalty)
        words = np.bincount(spans[0], spans[3], len(segments)).astype(np.int64)
        spans[2] += (done + np.cumsum(words) - words)[spans[0]]
        spans[0] = 0
        done += words.sum()
        found.append(spans)
    spans = np.concatenate(found, axis=1)
    heads = np.flatnonzero(np.diff(spans[1], prepend=-1))
    return np.concatenate([spans[:3, heads], np.add.reduceat(spans[3:], heads, axis=1)]) if len(heads) else spans


def label_texts(texts: pa.Array, model: Model, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language (the number after the last for unknown) and its share of the letters, and all spans."""
    long = len(texts) == 1 and (pc.binary_length(texts)[0].as_py() or 0) > SLICE_BYTES
    spans, n = (find_long_spans if long else find_spans)(texts, model, penalty), len(texts)
    letters = np.zeros((n, len(model.languages) + 1))
    np.add.at(letters, (spans[0], spans[1]), spans[4])
    total = letters.sum(axis=1)
    blank = total == 0
    for i in np.flatnonzero(~blank):
        # Symbols outside ASCII look like letters until their Unicode class is asked for.
        blank[i] = not any(map(str.isalpha, texts[i].as_py()))
    return (np.where(blank, len(model.languages), letters.argmax(axis=1)), np.where(blank, 0.0, letters.max(axis=1) / np.maximum(total, 1)),
            spans[:, ~blank[spans[0]]])


def identify(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(id, lang_pred, score, spans) for every row of ``docs``.

    ``spans`` lists (lang, first_word, n_words) over the text's runs of letters;
    ``lang_pred`` is the language with the most letters and ``score`` its share
    of them.  Null texts and texts without a letter give ``und``, score 0 and no
    spans, as does everything if the model knows no language.  Null ids and
    repeated rows are kept.  Other columns are ignored.
    """
    languages = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                lang, score, found = label_texts(part.column("text"), model, penalty)
                spans = pa.StructArray.from_arrays([pa.array(languages[found[1]], pa.string()), pa.array(found[2]), pa.array(found[3])],
                                                   ["lang", "first_word", "n_words"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(found[0], np.arange(part.num_rows + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(languages[lang], pa.string()), pa.array(score), lists],
                                                 ["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = T.StructType.fromDDL("lang_pred string, score double, "
                                 "spans array<struct<lang: string, first_word: bigint, n_words: bigint>>")
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *found.fields])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def keep_known(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in one or more known languages, with all columns.

    Every row is judged by its own text, whatever its id.
    """
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place, SLICE_BYTES):
                lang, _, _ = label_texts(part.column(place), model, SWITCH_PENALTY)
                yield part.filter(pa.array(lang < len(model.languages)))

    return docs.mapInArrow(run, docs.schema)


def held_out(id: Column) -> Column:
    """A fixed quarter of all ids, never learned from, on which accuracy can be measured."""
    return F.pmod(F.crc32(id.cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.where(~known))
    found = identify(docs, model)
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred",
                        "score", "spans")
