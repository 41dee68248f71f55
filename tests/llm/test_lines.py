"""Repeated lines against all pairs of lines, over made-up texts."""

import random

import pytest

from marea.llm import lines
from marea.llm.lines import without_repeated_lines
from marea.session import pin_for_now


def expected(rows, percent):
    lines = []
    for doc, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            words = frozenset(line.lower().replace("\t", " ").split())
            if text is not None and words:
                lines.append(((doc is None, doc or 0, i), words))
    lines.sort(key=lambda x: x[0])
    gone = {place for n, (place, words) in enumerate(lines)
            if any(100 * len(words & w) >= percent * len(words | w) for _, w in lines[:n])}
    return {d: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d is None, d or 0, i) not in gone)
            for d, t in rows}


@pytest.mark.parametrize("percent", [80, 60])
def test_matches_all_pairs(spark, percent):
    rng = random.Random(8)
    common, rare = [f"c{i}" for i in range(20)], [f"Ré{i}" for i in range(400)]
    pool = [[rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randint(3, 40))] for _ in range(60)]
    rows = []
    for doc in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(pool))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(rare)
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines)))
    rows += [(None, rows[0][1]), (200, None), (201, ""), (202, "\n\n"), (203, " ".join(f"w{i}" for i in range(30000)))]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, line int, lines string")
    found = without_repeated_lines(docs.repartition(3), percent)
    assert found.columns == [*docs.columns, "removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected(rows, percent)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert without_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    line = "one two three four five six seven eight"
    rows = [(1, line), (1, line), (1, f"short\n{line} nine"), (2, f"{line}\nend")]
    found = without_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sum(line in r.text for r in found) in (1, 2) and sum(r.removed for r in found) in (2, 3)


def test_short_lines_are_compared(spark):
    rows = [(1, "All rights reserved.\nfirst"), (2, "second\n\nall rights  reserved."), (3, "one two three four\n\n "),
            (4, "one two three four five\nall rights"), (5, "first")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "second\n", 3: rows[2][1], 4: "all rights", 5: ""}


def test_lines_with_the_same_rare_words_are_no_candidates(spark, monkeypatch):
    """Long, different lines (made up) that share 25 rare words among 175 common ones."""
    rng = random.Random(4)
    rare, common = [f"r{i:05}" for i in range(25)], [f"c{i:05}" for i in range(2000)]
    rows = [(i, " ".join(rare + rng.sample(common, 175))) for i in range(60)] + [(60, " ".join(common * 100))]
    counts = {}

    def counted(df, prefix):
        stored, drop = pin_for_now(df, prefix)
        counts[prefix] = stored.count()
        return stored, drop

    monkeypatch.setattr(lines, "pin_for_now", counted)
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(rows)
    assert counts["candidates"] < len(rows)
