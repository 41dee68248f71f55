"""Near-duplicate groups against a brute-force search over small made-up texts."""

import random

import pytest

from marea.llm.near_duplicates import MinHash, near_duplicates, without_near_duplicates


def shingle_set(text, width=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
    words = [w for w in words if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, percent):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, s in sets:
        for b, t in sets:
            if a < b and s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(3000)]
    rows, base = [], None
    for i in range(400):
        if i % 8 == 0:
            base = [rng.choice(words) for _ in range(rng.randint(3, 200))]
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(400, None), (401, ""), (402, " \n\t"), (403, "One two"), (404, "one  TWO"), (405, "one two three"),
             (406, "É one two"), (407, "é one two"), (408, "long " * 50000), (409, "long " * 40000)]
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, texts, percent):
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS class", "'x' AS key")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, MinHash(percent=percent)).collect()}
    assert found == brute_force(texts, percent)


def test_large_chained_group_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr("marea.llm.near_duplicates.BLOCK", 16)
    rng = random.Random(7)
    text, rows = [f"a{i}" for i in range(150)], []
    for i in range(120):  # each text differs from the one before in one word
        text[rng.randrange(150)] = f"b{i}"
        rows.append((i, " ".join(text)))
    found = {r.doc_id: r.component_id for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), MinHash(percent=85)).collect()}
    assert found == {i: c for i, (_, c) in brute_force(rows, 85).items()}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "same text here now ok"), (1, "same text here now ok"), (None, "same text here now ok"), (None, "alone")]
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == [(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    same = "one two three four five six"
    rows = [(3, same), (2, same), (2, same), (None, same), (4, None), (4, None), (5, ""), (None, "other words"), (2, "a second text of this id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, root string")
    found = without_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        [(2, same), (4, None), (4, None), (5, ""), (None, "other words"), (2, "a second text of this id")], key=str)
