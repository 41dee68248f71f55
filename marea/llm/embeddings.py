"""Near-duplicate embeddings: small-world graphs per shard, every shard queried.

1. Vectors that are equal form a class; the graphs hold one of each.
2. The classes are dealt into shards by hash. Each shard builds its graph and
   audits it: vectors near known members are searched, and the beam is widened
   until enough of the true links are found.
3. Every class is searched in every shard. Hits are confirmed by cosine in
   double precision.
4. A shard answers with the number of links and the groups they lead to, not
   with the pairs. Connected components join the groups of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.components import components
from marea.llm.smallworld import SmallWorld
from marea.session import pin


@dataclass(frozen=True)
class Search:
    """shards: graphs to build at least; a task holds the vectors of one.
    shard_size: different vectors in a shard, on average at most. recall: share
    of the links that an audit of `audited` vectors must find."""

    least_cosine: float = 0.9
    shards: int = 8
    shard_size: int = 50_000
    recall: float = 0.98
    audited: int = 200


_MARGIN = 1e-4  # more than single precision can be wrong by


def _links(graph: SmallWorld, queries: np.ndarray, vectors: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) pairs within the least cosine, in parts of bounded size.
    Close calls are decided in double precision."""
    for query, hit, sims in graph.parts_within(queries, least - _MARGIN):
        keep = sims >= least + _MARGIN
        close = np.flatnonzero(~keep)
        for some in (close[i:i + (1 << 16)] for i in range(0, len(close), 1 << 16)):
            keep[some] = np.einsum("ij,ij->i", queries[query[some]], vectors[hit[some]]) >= least
        yield query[keep], hit[keep]


def audited_graph(vectors: np.ndarray, search: Search) -> SmallWorld:
    """A graph whose beam finds the wanted share of links for vectors around its members."""
    graph = SmallWorld(vectors)
    rng = np.random.default_rng(5)
    picked = vectors[rng.permutation(len(vectors))[:search.audited]]
    noise = rng.normal(size=picked.shape)
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    reach = np.sqrt(1 / search.least_cosine ** 2 - 1)
    queries = picked + 0.9 * reach * noise
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    links = (queries @ vectors.T >= search.least_cosine).sum()
    while links and graph.beam < len(vectors):
        found = sum(len(hit) for _, hit in _links(graph, queries, vectors, search.least_cosine))
        if found >= search.recall * links:
            break
        graph.beam *= 2
    return graph


def _groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that links reach, for each of `count` members."""
    group = np.arange(count)
    while True:
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
        if np.array_equal(group, before):
            return group


class _Shard:
    def __init__(self, keys: np.ndarray, copies: np.ndarray, vectors: np.ndarray, search: Search):
        self.keys, self.copies, self.vectors, self.search = keys, copies, vectors, search
        self.graph = audited_graph(vectors, search)
        self.group = np.arange(len(keys))
        for a, b in _links(self.graph, vectors, vectors, search.least_cosine):
            a, b = self.group[a], self.group[b]
            apart = a != b
            if apart.any():
                self.group = _groups(len(keys), a[apart], b[apart])[self.group]

    def answer(self, keys: np.ndarray, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Per query with links: its key, the rows it links with, and a row for each group."""
        for query, hit in _links(self.graph, queries, self.vectors, self.search.least_cosine):
            other = self.keys[hit] != keys[query]
            query, hit = query[other], hit[other]
            links = np.bincount(query, self.copies[hit], len(keys)).astype(np.int64)
            query, group = np.divmod(np.unique(query * len(self.keys) + self.group[hit]), len(self.keys))
            first = np.concatenate([[True], query[1:] != query[:-1]])[:len(query)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[query], pa.int64()), pa.array(self.keys[group], pa.int64()),
                 pa.array(np.where(first, links[query], 0), pa.int64())], names=["a", "b", "links"])


def _search_shards(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its own members first."""
        shard, current, members = None, None, []
        for batch in batches:
            shards, own = batch["shard"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False) == 0
            keys, copies = batch["key"].to_numpy(), batch["copies"].to_numpy()
            cuts = np.flatnonzero(np.diff(shards) | np.diff(own.astype(int))) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)], strict=True):
                if a == b:
                    continue
                values = batch["unit"].slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if shards[a] != current:
                    if members:
                        yield from _finish(members, search)
                    shard, current, members = None, shards[a], []
                if own[a]:
                    members.append((keys[a:b], copies[a:b], values))
                    continue
                if shard is None and not members:
                    continue  # no vector of this length lives here
                if shard is None:
                    shard = _Shard(*map(np.concatenate, zip(*members, strict=True)), search)
                    yield from shard.answer(shard.keys, shard.vectors)
                    members = []
                yield from shard.answer(keys[a:b], values)
        if members:
            yield from _finish(members, search)
    return run


def _finish(members: list, search: Search) -> Iterator[pa.RecordBatch]:
    """Answers a shard that no other vector visits."""
    shard = _Shard(*map(np.concatenate, zip(*members, strict=True)), search)
    yield from shard.answer(shard.keys, shard.vectors)


def _shard_count(units: DataFrame, search: Search) -> int:
    """Shards that hold the different keys of `units` with at most shard_size in each on average."""
    return max(search.shards, -(-units.select("key").distinct().count() // search.shard_size))


def linked_embeddings(rows: DataFrame, search: Search = Search()) -> DataFrame:
    """Per row of `rows` (vec_id, embedding, any other columns): vec_id,
    n_links, component_id and kept.

    n_links counts the other rows within the least cosine, copies included.
    component_id is the smallest vec_id that links reach; `kept` marks the row
    that carries it. Vectors that are null, zero, or hold a null or non-finite
    component link with nothing, and so do vectors of different lengths."""
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    units = pin(rows.select("vec_id", F.when(usable, F.transform(values, lambda x: x / norm)).alias("unit"))
                .withColumn("key", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), "vectors")
    classes = units.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))

    shards = _shard_count(units, search)
    own = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    visits = classes.select("key", "unit", "copies", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("at"), own.alias("own"))
    visits = visits.select((F.size("unit").cast("long") * shards + F.col("at")).alias("shard"),
                           (F.col("at") != F.col("own")).cast("int").alias("visits"), "key", "copies", "unit")
    found = visits.repartition("shard").sortWithinPartitions("shard", "visits", "key").mapInArrow(
        _search_shards(search), "a bigint, b bigint, links bigint")
    found = pin(found, "links")

    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    roots = components(found.select("a", "b"))
    named = (classes.select("key", "copies", "first_id").join(counts, "key", "left")
             .join(roots, F.col("key") == F.col("id"), "left")
             .select("key", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "key").alias("root")))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = named.join(ids, "root").select("key", "n_links", "component_id")
    return units.join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors among all embeddings of a folder."""
    return linked_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
