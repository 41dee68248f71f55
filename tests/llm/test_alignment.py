"""Token alignment: same groups and links as following both tokenizers byte by byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marea.llm import alignment
from marea.llm.alignment import document_alignment, merge_path, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    # Made up for the test: control strings, repeated blanks, letters of many scripts, long runs.
    rng = random.Random(5)
    made = [None, "", " ", "a", "  two  spaces \n\n", "▁ x ▁", "<|endoftext|> </s> <0x0A> <unk>", "café ȩ́ 漢字 한국어 😀\x00",
            "word " * 4_000, "a" * 5_000, "word word", "word word"]
    return made + [" ".join("".join(rng.choice("aeinrsté") for _ in range(rng.randint(1, 9))) for _ in range(60)) for _ in range(40)]


def expected(docs):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    result, links = {}, {}
    for doc, text in docs:
        a = b = []
        if text:
            a = [(i, bytes(byte_of[c] for c in library.id_to_token(i))) for i in library.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]
            if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
                a = b = []
        ends = [{}, {}]
        for side, found in zip((a, b), ends, strict=True):
            at = 0
            for i, token in side:
                at += len(token)
                found[at] = i
        shared = sorted(ends[0].keys() & ends[1].keys())
        groups = [";".join("|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in ends)
                           for low, high in zip([0, *shared], shared))] if a else [""]
        links[doc] = [(ends[0][e], ends[1][e]) for e in shared]
        result[doc] = [len(a), len(b), len(shared), len(shared), hashlib.sha256(groups[0].encode()).hexdigest() if a else ""]
    counts = Counter(link for found in links.values() for link in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for doc, found in links.items():
        result[doc][4:4] = [sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found)]
    return {doc: tuple(row) for doc, row in result.items()}


@pytest.mark.parametrize("shared_pairs", [1_000_000, 20])
def test_documents(spark, scratch, monkeypatch, shared_pairs):
    docs = list(enumerate(texts()))
    rows = [(i, t, "x") for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared_pairs)
    found = document_alignment(spark, scratch).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(docs)
    assert len(found) == len(docs)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_alignment(spark, scratch).count() == 0


def test_merge_path():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        piece = int(rng.integers(1, 12))
        order = sorted([(x, 0) for x in a.tolist()] + [(x, 1) for x in b.tolist()])
        assert merge_path(a, b, piece).tolist() == [side == 0 for _, side in order]
        i, j = shared_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
