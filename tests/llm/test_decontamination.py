"""Benchmark passages: edit distances and hits against brute force, odd rows included."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marea.llm.decontamination import Item, LeakFinder, benchmark_leaks, edit_distance_within


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=400, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abcd", max_size=25), st.integers(0, 5))
def test_edit_distance(item, text, errors):
    distance = least_distance(item, text)
    assert edit_distance_within(item, text, errors) == (distance if distance <= errors else None)


def test_edited_passages_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    items = [(i, " ".join(word() for _ in range(30)), "x") for i in range(30)]
    items += [(30, "too short", "x"), (31, None, "x"), (None, items[0][1], "x"), (1, items[1][1], "x")]
    rows, expected = [], {}
    for i in range(300):
        filler = [word() for _ in range(40)]
        chosen = rng.randrange(2, 30)
        text = list(items[chosen][1].upper())
        for _ in range(rng.randint(0, 12)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        rows.append((i, " ".join(filler[:20]) + ".\n" + "".join(text) + "; " + " ".join(filler[20:]), "x"))
        plain = " ".join("".join(c if c.isalnum() else " " for c in rows[-1][1].lower()).split())
        item = items[chosen][1]
        distance = least_distance(item, plain)
        held = distance <= int(0.05 * len(item)) or least_distance(item.split(), plain.split()) <= 2
        expected[i] = [(chosen, distance)] if held else []
    rows += [(300, None, "x"), (301, "", "x"), (302, "too short", "x"), (303, items[1][1] + " " + items[0][1], "x")]
    expected |= {300: [], 301: [], 302: [(30, 0)], 303: [(0, 0), (1, 0), (1, 0), (None, 0)]}
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == expected
    assert sum(map(bool, expected.values())) > 100
    assert benchmark_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_blocks_give_the_same_leaks(spark, monkeypatch):
    items = [(i, f"alpha{i} beta gamma{i} delta epsilon{i}") for i in range(9)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr("marea.llm.decontamination.BLOCK_CHARS", 100)
    assert sorted(x.item_id for x in benchmark_leaks(docs, benchmark).first().leaks) == list(range(9))


def test_replaced_words_are_found(spark):
    rng = random.Random(3)
    item = "the quick brown fox jumps over the lazy dog near an old stone bridge at dawn"
    rows = []
    for i in range(60):
        words = item.split()
        for at in rng.sample(range(len(words)), 2 if i < 40 else 5):
            words[at] = "extraordinarily"
        rows.append((i, "before it " + " ".join(words) + " and after"))
    rows.append((60, "before " + item.replace("fox", "red fox").replace("lazy ", "")))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "over the lazy dog now")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {i: [1] if i < 40 or i == 60 else [] for i in range(61)}


def test_short_items_stand_as_they_are(spark):
    items = ["What is the capital?", "Paris", "不管黑猫白猫，捉到老鼠就是好猫。", "北京", "?!"]
    texts = ["what is the CAPITAL", "of what is the capital, then", "what is the capitals", "somewhat is the capital", "what is a capital",
             "(paris)", "parish", "comparis on", "他说不管黑猫白猫，捉到老鼠就是好猫呀", "在北京市", "", None, "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in (text or "").lower()).split())

    def held(item, text):
        return plain(item) in plain(text) if item in items[2:4] else bool(plain(item)) and f" {plain(item)} " in f" {plain(text)} "

    expected = {d: [i for i, item in enumerate(items) if held(item, text)] for d, text in enumerate(texts)}
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in benchmark_leaks(docs, benchmark).collect()} == expected


def test_typo_in_the_first_of_two_equal_pieces():
    finder = LeakFinder([Item(1, "aaa bbb ccc ddd" * 2, errors=1)])
    assert finder.find("axa bbb ccc ddd" + "aaa bbb ccc ddd") == [(1, 1)]
