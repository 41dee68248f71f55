"""Mixing: targets against a step-by-step resharing, exact quotas, stable reruns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marea.llm.mixing import Mix, hypergeometric, split_quotas


def reshare(sizes, weights, most):
    """Shares the total by weight and hands on what sources can't take."""
    target, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        source = rng.choice([None, "a", "b", "b", "b", "b", "b", "ä", "𝄞", "z"]) if i > 20 else "tiny"
        rows.append((i, " ".join(["w"] * rng.randint(0, 60)) if i % 97 else None, source, "x"))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, rank string")


def test_targets_and_taken_words(documents):
    rows, docs = documents
    found = Mix(docs, shards=7).report().collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = reshare(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    source, taken = {r[0]: r[2] for r in rows}, Counter()
    for r in found:
        assert r.target == pytest.approx(expected[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
        assert r.taken <= 3 * r.size and r.taken == r.size * len(r.shards)
        taken[source[r.doc_id]] += r.taken
    for s, target in expected.items():
        assert abs(taken[s] - target) <= 61
    assert sorted(map(tuple, found)) == sorted(map(tuple, Mix(docs.repartition(5), shards=7).report().collect()))


def test_mixed_texts_carry_every_copy(documents):
    _, docs = documents
    mix = Mix(docs, shards=4)
    copies = Counter(r.doc_id for r in mix.texts().collect())
    assert copies == Counter({r.doc_id: len(r.shards) for r in mix.report().collect() if r.shards})
    assert mix.texts().columns == [*docs.columns, "shard"]


def test_split_keeps_quotas_exact(spark):
    quotas = [1000, 0, 1, 37, 5000]
    rows = split_quotas(spark.createDataFrame([(quotas,)], "counts array<bigint>"), 11, 1).collect()
    assert sorted(r.shard for r in rows) == list(range(11))
    assert [sum(c) for c in zip(*(r.counts for r in rows), strict=True)] == quotas
    assert {sum(r.counts) for r in rows} <= {sum(quotas) // 11, sum(quotas) // 11 + 1}
    assert all(350 < r.counts[4] < 550 for r in rows)


def test_hypergeometric_matches_the_distribution(spark):
    from math import comb
    good, total, drawn = 9, 30, 12
    steps = spark.range(20000).select(hypergeometric(F.lit(good), F.lit(total), F.lit(drawn), (F.col("id") + 0.5) / 20000).alias("k"))
    for k, n in steps.groupBy("k").count().collect():
        assert n / 20000 == pytest.approx(comb(good, k) * comb(total - good, drawn - k) / comb(total, drawn), abs=2e-4)


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert Mix(spark.createDataFrame([], schema)).report().count() == 0
    rows = [(1, "a b", None), (1, "a b", None), (None, None, None), (2, "", "s")]
    found = Mix(spark.createDataFrame(rows, schema)).report().collect()
    assert len(found) == 4 and sum(r.taken for r in found) == 4
