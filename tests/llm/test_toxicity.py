"""Toxicity: held-out accuracy on made-up texts, misspellings and odd rows."""

import random
import string

import numpy as np

from marea.llm.toxicity import Training, score_toxicity, subwords, train, train_on_labels

BAD = ["blurgh", "snarkle", "grotwad"]
_LETTERS = random.Random(9)
PLAIN = ["".join(_LETTERS.choice(string.ascii_lowercase[:12]) for _ in range(_LETTERS.randint(2, 8))) for _ in range(400)]


def text(rng, bad=()):
    words = rng.choices(PLAIN, k=rng.randint(20, 80))
    for b in bad:
        words.insert(rng.randrange(len(words)), b)
    return " ".join(words)


def test_subwords_stay_with_their_text():
    alone = [np.sort(subwords([t], 1 << 18)[0]) for t in ("ab cde", "", "fgh", "12")]
    found, ends = subwords(["ab cde", None, "fgh", "12"], 1 << 18)
    for k, expected in enumerate(alone):
        assert np.array_equal(np.sort(found[ends[k]:ends[k + 1]]), expected)
    # "ab" gives <ab, ab>, <ab>; "cde" gives three, two and one.
    assert np.diff(ends).tolist() == [9, 0, 6, 0]


def test_held_out_accuracy_and_misspellings(spark):
    rng = random.Random(4)
    rows = [(text(rng, rng.choices(BAD, k=2)), 1) for _ in range(400)] + [(text(rng), 0) for _ in range(400)]
    labelled = spark.createDataFrame(rows + [("blurgh", None), (None, 0)], "text string, toxic int")
    model = train(labelled, Training(buckets=1 << 16, epochs=30))
    fresh = [(1, text(rng, ["blurgh", "grotwad"])) for _ in range(60)] + [(0, text(rng)) for _ in range(60)]
    fresh += [(1, text(rng, ["blurghh", "snarkkle", "grotwadd"])) for _ in range(20)]  # misspelt
    odd = [(-1, None), (-1, ""), (-1, "12 !")]
    docs = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(fresh + odd)], "doc_id long, text string, toxicity string")
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    right = [(found[i] >= 0.5) == bool(y) for i, (y, _) in enumerate(fresh)]
    assert np.mean(right[:120]) > 0.95 and np.mean(right[120:]) > 0.8
    assert len({found[len(fresh) + k] for k in range(3)}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_one_class_only(spark):
    model = train(spark.createDataFrame([("a", 0)], "text string, toxic int"))
    assert model.scores(["a", None]).max() < 0.01


def test_labels_beside_the_texts(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, rng.choices(BAD, k=2) if i % 2 else ())) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)] + [(900, 0), (None, 1), (801, None), (999, 1)], "doc_id long, toxic int")
    model = train_on_labels(docs, labels, Training(buckets=1 << 16, epochs=30))
    assert np.mean([(s >= 0.5) == i % 2 for (i, _), s in zip(rows[800:], model.scores([t for _, t in rows[800:]]), strict=True)]) > 0.95
    assert train_on_labels(docs, labels.limit(0)).scores(["a"]).max() < 0.01
