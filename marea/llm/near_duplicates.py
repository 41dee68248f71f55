"""Near-duplicate documents: banded MinHash with sequential Bayesian pruning.

1. Each text becomes its set of distinct word shingles. Texts with the same
   set form a class, and one text stands for the class from there on.
2. Classes that agree on a whole band of MinHash values share a bucket.
3. Within a bucket, signatures are compared batch by batch. A pair is dropped
   as soon as the posterior probability that it reaches the threshold falls
   below the allowed miss probability.
4. The pairs that survive are confirmed on their full shingle sets.

Only links that join two groups leave a task, so a group of many similar
texts gives as many rows as it has members, not as it has pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marea.llm import textbatch
from marea.llm.components import components
from marea.operators.joins import bounded_broadcast
from marea.session import pin

# A bucket with more classes than this is compared in blocks of this size.
BLOCK = 1000


@dataclass(frozen=True)
class MinHash:
    """percent: texts link when 100 * shared >= percent * all shingles.
    width: words per shingle. rows: MinHash values per band. miss: chance that
    a pair right at the threshold shares no band, and that it is pruned."""

    percent: int = 80
    width: int = 5
    rows: int = 6
    miss: float = 1e-4

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))

    def factors(self) -> np.ndarray:
        rng = np.random.default_rng(20240229)
        return rng.integers(0, 1 << 63, self.bands * self.rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signatures(self, sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row of MinHash values per non-empty set."""
        starts = ends[:-1][np.diff(ends) > 0]
        out = np.empty((len(starts), self.bands * self.rows), dtype=np.uint64)
        if len(starts):
            for k, factor in enumerate(self.factors()):
                out[:, k] = np.minimum.reduceat(sets * factor, starts)
        return out


@cache
def least_matches(percent: int, batch: int, batches: int, miss: float) -> tuple[int, ...]:
    """For each number of batches compared, the fewest matches at which the
    posterior probability of reaching the threshold is still `miss` or more,
    under a uniform prior on the similarity."""
    grid = (np.arange(2000) + 0.5) / 2000
    reaches = grid >= percent / 100
    bounds = []
    for n in range(batch, batch * batches + 1, batch):
        m = np.arange(n + 1)[:, None]
        likelihood = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        posterior = weight[:, reaches].sum(axis=1) / weight.sum(axis=1)
        bounds.append(int(np.argmax(posterior >= miss)))
    return tuple(bounds)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in textbatch.runs(texts):
        words, ends = textbatch.word_hashes(data, offsets)
        yield row, *textbatch.distinct(*textbatch.shingles(words, ends, width))


def _class_ids(sets: np.ndarray, ends: np.ndarray) -> list[bytes | None]:
    return [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None
            for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _band_keys(config: MinHash):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, ends in _sets(batch["text"], config.width):
                sizes = np.diff(ends)
                values = textbatch.mix(config.signatures(sets, ends))
                keys = np.zeros((len(values), config.bands), dtype=np.uint64)
                for r in range(config.rows):
                    keys = keys * np.uint64(0x9E3779B97F4A7C15) + values[:, r::config.rows]
                keys = textbatch.mix(keys + np.arange(config.bands, dtype=np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, config.bands, 0))]), pa.int32()),
                    pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(row, len(sizes)) for c in ("doc_id", "text_id")), pa.array(sizes, pa.int64()),
                     pa.array(_class_ids(sets, ends), pa.binary()), lists],
                    names=["doc_id", "text_id", "n_shingles", "class", "keys"])
    return sign


def _full_sets(config: MinHash):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, ends in _sets(batch["text"], config.width):
                filled = np.flatnonzero(np.diff(ends))
                values = config.signatures(sets, ends).astype(np.uint16)
                ids = _class_ids(sets, ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in filled], pa.binary()),
                     pa.array([v.tobytes() for v in values], pa.binary()),
                     pa.array([sets[ends[i]:ends[i + 1]].tobytes() for i in filled], pa.binary())],
                    names=["class", "signature", "shingles"])
    return read


def linked_groups(signatures: np.ndarray, sets: list[np.ndarray], side: np.ndarray, config: MinHash) -> np.ndarray:
    """The group of each member of one bucket: members end up in one group
    when links on full sets connect them.

    `side` is 0 or 1 where two blocks meet, whose own pairs are compared
    elsewhere, and -1 in a block compared with itself."""
    count = len(sets)
    group = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    universe, local = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(universe), dtype=bool)
    bounds = least_matches(config.percent, config.rows * 4, signatures.shape[1] // (config.rows * 4), config.miss)
    for i in range(count - 1):
        others = np.arange(i + 1, count)
        if side[i] >= 0:
            others = others[side[others] != side[i]]
        others = others[group[others] != group[i]]
        shorter, longer = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * shorter >= config.percent * longer]
        matches = np.zeros(len(others), dtype=np.int64)
        for k, bound in enumerate(bounds):
            if not len(others):
                break
            part = slice(k * config.rows * 4, (k + 1) * config.rows * 4)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, matches = others[matches >= bound], matches[matches >= bound]
        if not len(others):
            continue
        own = local[ends[i]:ends[i + 1]]
        present[own] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])])
        picked = np.repeat(ends[others] - starts[:-1], sizes[others]) + np.arange(starts[-1])
        shared = np.add.reduceat(present[local[picked]].astype(np.int64), starts[:-1])
        present[own] = False
        linked = others[100 * shared >= config.percent * (sizes[others] + sizes[i] - shared)]
        if len(linked):
            merged = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, merged)] = merged[0]
    return group


def _verify(config: MinHash):
    def links(ids: list[bytes], signatures: list[bytes], sets: list[bytes], side: list[int]) -> list[tuple[bytes, bytes]]:
        matrix = np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(len(ids), -1)
        group = linked_groups(matrix, [np.frombuffer(s, dtype=np.uint64) for s in sets], np.array(side), config)
        return [(ids[i], ids[g]) for i, g in enumerate(group) if i != g]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []

        def done() -> pa.RecordBatch:
            found = links(*map(list, zip(*rows, strict=True))) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary())],
                names=["a", "b"])

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("class", "signature", "shingles", "side")]
            for key, *row in zip(batch["cell"].to_pylist(), *columns, strict=True):
                if key != cell:
                    yield done()
                    cell, rows = key, []
                rows.append(row)
        yield done()
    return verify


def _cells(members: DataFrame) -> DataFrame:
    """Rows (cell, side, class): the places where a class meets its bucket.

    A bucket of up to BLOCK classes is one cell. A larger one is dealt into
    blocks by hash, and every two blocks meet in a cell of their own."""
    members = (members.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")))
    met = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return met.select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        F.when(F.col("block") == F.col("other"), -1).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
        "class")


def near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Per row of `docs` (doc_id, text, any other columns): doc_id,
    n_shingles, component_id and kept.

    component_id is the smallest doc_id that links reach; `kept` marks the
    document that carries it. A null or blank text has no shingles and links
    with nothing. A row without doc_id still joins its group, whose
    component_id it gets, and is kept only if the whole group has no doc_id.
    Repeated rows each return a row.
    """
    return _grouped(docs, config).select("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """One document of each group of near duplicates in `docs`: the one with
    the smallest doc_id, and one row of it where rows are repeated. Texts
    without words all stay."""
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id")
    found = pin(_grouped(docs, config).where(F.col("root").isNotNull()).groupBy("root", place.alias("place")).count(), "groups")
    first = found.groupBy("root").agg(F.min("place").alias("first"))
    going = found.join(first, "root").where(F.col("place") != F.col("first")).select("place.*")
    repeated = found.where("count > 1").select("place.*")

    def match(rows: DataFrame) -> list:
        return [docs["doc_id"].eqNullSafe(rows["doc_id"]), F.xxhash64(docs["text"]) == rows["text_id"]]

    kept = docs.join(bounded_broadcast(going), match(going), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(bounded_broadcast(repeated), match(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(bounded_broadcast(repeated), match(repeated), "left_anti").unionByName(once)


def _grouped(docs: DataFrame, config: MinHash) -> DataFrame:
    """Per row: doc_id, text_id (a hash of the text), n_shingles, component_id
    and root, which names its group and is null for a text without words."""
    texts = docs.select("doc_id", "text")
    signed = pin(texts.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        _band_keys(config), "doc_id bigint, text_id bigint, n_shingles bigint, class binary, keys array<bigint>"), "shingled")
    classes = signed.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("first_id"))
    entries = signed.where(F.col("class").isNotNull()).select("class", F.explode("keys").alias("key")).distinct()

    # Many bands give the same set of members: one of these buckets is enough.
    buckets = (entries.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("class")).alias("mark"), F.min("class").alias("least"))
        .where("size > 1").groupBy("size", "mark", "least").agg(F.min("key").alias("key")).select("key", "size"))
    members = pin(entries.join(buckets, "key"), "buckets")

    wanted = members.select("class").distinct()
    sources = signed.join(wanted, "class", "left_semi").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("s")).select(F.col("s.doc_id").alias("id")).distinct()
    found = texts.join(bounded_broadcast(sources), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    full = found.mapInArrow(_full_sets(config), "class binary, signature binary, shingles binary")
    cells = _cells(members).join(full, "class")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_verify(config), "a binary, b binary")

    grouped = components(links)
    first = (classes.join(grouped, classes["class"] == grouped["id"], "left")
             .select("class", "first_id", F.coalesce("root", "class").alias("root")))
    ids = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = first.join(ids, "root").select("class", "root", "component_id")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.drop("keys").join(named, "class", "left").select(
        "doc_id", "text_id", "n_shingles", component.alias("component_id"), "root")


def document_components(spark, folder: str) -> DataFrame:
    """Groups of near-identical texts among the documents of a folder, linked
    from 85 percent of shared five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), MinHash(percent=85))
