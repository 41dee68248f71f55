"""Language identification: a proper distribution, and held-out accuracy on made-up languages."""

import random

import numpy as np
import pytest

from marea.llm.language import CharModels, identify_languages, labelled_sample

SYLLABLES = {"aa": ["ka", "ki", "ta", "no", "mi", "ra"], "bb": ["ta", "sch", "un", "er", "ki", "ß"], "cc": ["éa", "ou", "ra", "mi", "x"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_probabilities_add_up_to_one():
    rng = random.Random(1)
    models = CharModels({lang: [sentence(rng, lang, 300)] for lang in SYLLABLES})
    letters = sorted({c for s in SYLLABLES.values() for x in s for c in x})
    for before in ("ka", "un", "zz", ""):
        base = models.entropies([before])[0] * len(before)
        total = sum(np.exp(-(models.entropies([before + c])[0] * (len(before) + 1) - base)) for c in letters)
        unseen = np.exp(-(models.entropies([before + "q"])[0] * (len(before) + 1) - base))
        assert total + unseen == pytest.approx(1, abs=1e-3)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    known = [(lang, sentence(rng, lang, 40)) for lang in SYLLABLES for _ in range(60)] + [(None, "?"), ("aa", None)]
    fresh = [(lang, sentence(rng, lang, 12)) for lang in SYLLABLES for _ in range(40)]
    odd = [("und", None), ("und", ""), ("und", "12 3!?"), ("aa", "kitano " * 200_000)]
    docs = spark.createDataFrame([(i, t, w) for i, (w, t) in enumerate(fresh + odd)], "doc_id long, text string, score string")
    labelled = spark.createDataFrame(known, "lang string, text string")
    found = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    right = [found[i].lang_pred == w for i, (w, _) in enumerate(fresh + odd)]
    assert np.mean(right[:120]) > 0.97 and all(right[120:])
    assert all(0 <= r.score <= 1 for r in found.values())
    alone = identify_languages(docs.where("doc_id = 5"), labelled).first()
    assert alone.score == pytest.approx(found[5].score)
    nothing = identify_languages(docs, labelled.limit(0)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]
    assert identify_languages(docs.limit(0), labelled).count() == 0


def test_every_language_gives_a_text_and_copies_count_once(spark):
    rows = [(lang, f"{lang} {i} " * 100) for lang in SYLLABLES for i in range(5)] * 3
    labelled = spark.createDataFrame(rows, "lang string, text string")
    assert [lang for lang, _ in labelled_sample(labelled, 1)] == sorted(SYLLABLES)
    assert labelled_sample(labelled, 1_000_000) == sorted(set(rows))
