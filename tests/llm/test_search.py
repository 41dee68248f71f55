"""Ranked search: same ranks and scores as scoring every document for every query."""

import math
import random
import re

from marea.llm import search
from marea.llm.search import ranked_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, queries, most=10):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    count, total = len(held), sum(len(t) for _, t in held)
    wanted = {}
    for item, text in queries:
        if text is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        scores = []
        for doc, words in held:
            length = 100 - 90 + 90 * len(words) * count // total
            score = 0
            for term in query:
                times = words.count(term)
                holding = sum(term in w for _, w in held)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * times // (1000 * times + 8 * length))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def rows():
    rng = random.Random(2)
    words = ["the", "Was", "sea", "été", "ÉTÉ", "x1", "東京", "a", "net", "nets", "sea-net", "İ", " ", "don't", "\t_"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "!?"), (None, "sea"), (203, "sea " * 50_000), (5, docs[5][1]), (204, docs[7][1]), (205, "rare")]
    queries = [(i, " ".join(rng.choices(words, k=4))) for i in range(12)]
    queries += [(20, None), (21, ""), (22, "unheard"), (23, "rare sea"), (None, "net"), (3, "x1"), (24, "sea sea SEA")]
    return docs, queries


def test_same_as_scoring_all(spark, monkeypatch):
    docs, queries = rows()
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    q = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    expected = every_score(docs, queries)
    assert sorted(map(tuple, ranked_matches(d, q).collect()), key=str) == expected
    monkeypatch.setattr(search, "BLOCK_CHARS", 60)
    monkeypatch.setattr(search, "SCORE_CELLS", 30)
    assert sorted(map(tuple, ranked_matches(d, q).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "sea")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert ranked_matches(docs.limit(0), queries).count() == 0
    assert ranked_matches(docs, queries.limit(0)).count() == 0
    assert ranked_matches(docs.where("doc_id = 2"), queries).count() == 0
