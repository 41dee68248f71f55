"""Embedding links against all pairs, over clusters, copies and odd vectors."""

import numpy as np
import pytest

from marea.llm import embeddings, smallworld
from marea.llm.embeddings import Search, linked_embeddings
from marea.llm.smallworld import SmallWorld


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(60, 32)))
    near = np.concatenate([unit(c + s * unit(rng.normal(size=(n, 32))))
                           for c, n, s in zip(centres, [300, 150] + [8] * 58, [0.1, 0.3] + [0.33] * 58, strict=True)])
    return np.concatenate([near, unit(rng.normal(size=(1500, 32)))])[rng.permutation(len(near) + 1500)]


def test_graph_finds_neighbours(vectors):
    query, hit = SmallWorld(vectors).within(vectors, 0.9)
    true = (vectors @ vectors.T >= 0.9).sum()
    assert len(hit) >= 0.97 * true
    assert len({*zip(query.tolist(), hit.tolist(), strict=True)}) == len(hit)


def test_links_match_all_pairs(spark, vectors):
    rows = [(i, (3 * v).tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000 + i, rows[i][1], 1) for i in range(20)]  # copies
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    rows += [(6000 + i, v, 1) for i, v in enumerate(odd)] + [(6100, [1.0, 2.0], 1), (6101, [2.0, 4.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int")
    found = {r.vec_id: r for r in linked_embeddings(df, Search(shards=3)).collect()}
    ids = np.array([r[0] for r in rows[:len(vectors) + 20]])
    x = unit(np.array([r[1] for r in rows[:len(vectors) + 20]]))
    links = (x @ x.T) >= 0.9
    degree = links.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in ids])
    assert (got <= degree).all() and got.sum() >= 0.97 * degree.sum()
    group = ids.copy()
    for _ in range(50):
        group = np.array([group[row].min() for row in links])
    assert np.mean([found[i].component_id == g for i, g in zip(ids, group, strict=True)]) > 0.99
    for i in range(6000, 6006):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert found[6101].component_id == 6100 and found[6101].n_links == 1
    assert linked_embeddings(df.limit(0)).count() == 0


def test_shards_follow_the_number_of_vectors(spark):
    keys = spark.range(1200).selectExpr("id % 601 AS key")
    assert embeddings._shard_count(keys, Search(shards=2, shard_size=100)) == 7
    assert embeddings._shard_count(keys, Search(shards=9, shard_size=100)) == 9


def test_a_hot_cluster_is_linked_in_parts(monkeypatch):
    rng = np.random.default_rng(7)
    vectors = unit(unit(rng.normal(size=16)) + 0.1 * unit(rng.normal(size=(3000, 16))))
    monkeypatch.setattr(smallworld, "_PAIRS", 100_000)
    shard = embeddings._Shard(np.arange(3000), np.ones(3000, dtype=np.int64), vectors, Search())
    parts = [len(hit) for _, hit in embeddings._links(shard.graph, vectors, vectors, 0.9)]
    assert sum(parts) == 3000 ** 2 and max(parts) <= 100_000
    answers = [row for batch in shard.answer(shard.keys, vectors) for row in batch.to_pylist()]
    assert len(answers) == 3000 and all(r["b"] == 0 and r["links"] == 2999 for r in answers)
