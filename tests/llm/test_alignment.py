"""Token alignment against a direct computation."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from lakebank.llm import alignment, packing

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, digest), and the count of every linked pair."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        body = b" " + (text or "").encode()
        if not text or b"".join(spelled_a) != body or b"".join(spelled_b) != body:
            found.append(([], [], []))
            continue
        groups, at_a, at_b, i, j = [], 0, 0, 0, 0
        while i < len(a):
            start, at_a = (i, j), at_a + len(spelled_a[i])
            i += 1
            while at_a != at_b:
                if at_b < at_a:
                    at_b += len(spelled_b[j])
                    j += 1
                else:
                    at_a += len(spelled_a[i])
                    i += 1
            groups.append((a[start[0]:i], b[start[1]:j]))
        found.append((a, b, groups))
    pairs = Counter((x[-1], y[-1]) for _, _, groups in found for x, y in groups)
    most = {}
    for (_, y), n in pairs.items():
        most[y] = max(n, most.get(y, 0))
    rows = []
    for a, b, groups in found:
        counts = [(pairs[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(a), len(b), len(groups), len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows, pairs


def test_given_and_odd_documents(spark, sf0001, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(alignment, "MERGED_RUNS", 3)
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    # Made-up texts: special tokens, the piece separator, blanks, bytes without a piece, repeated rows.
    texts += [None, "", " ", "a▁b", "<|endoftext|> </s> <0x41>", "  two\n\n\t漢字 \U0001F600", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame([(None if i % 50 == 3 else i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, pair string").repartition(3)
    rows, counts = alignment.align_tokenizers(docs, *FILES)
    wanted, pairs = expected(texts)
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(
        repr((None if i % 50 == 3 else i, *w)) for i, w in enumerate(wanted))
    assert {(r["a"], r["b"]): r["n"] for r in counts.collect()} == pairs
    assert alignment.align_tokenizers(docs.where("false"), *FILES)[0].count() == 0


def test_white_space_without_end():
    fast, plain = packing.TextTokenizer(FILES[0]), Tokenizer.from_file(FILES[0])
    for blank in " \t\n":
        text = f"a{blank * 1_000_000}b"
        assert fast.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
