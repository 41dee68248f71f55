"""Ranked lexical search without an index: queries are answered by scanning the documents.

The terms of all queries form one Aho-Corasick automaton. Each term carries a
border mark on both sides, so that it matches whole words only. One pass over the
texts counts how often each document holds each term. These counts give the
corpus figures (documents with a term, average length) and then every document's
scores, of which each task keeps only the best per query.

The score is BM25 in whole numbers, so reruns on any machine rank alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.session import pin

# Queries are sent to the tasks in blocks of about this many characters. Each
# block takes a pass over the documents.
BLOCK_CHARS = 4_000_000

# Scores that a task holds at once: documents times queries.
SCORE_CELLS = 1_000_000

# Rows that a task turns into one Arrow batch.
BATCH_ROWS = 512

# Terms are runs of ASCII letters and digits and all characters beyond ASCII,
# with A-Z as a-z. Every other byte becomes a space, the border mark.
_BORDERED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_terms(text: bytes) -> bytes:
    """The terms of a UTF-8 text between border marks."""
    return b" " + text.translate(_BORDERED) + b" "


class TermScan:
    """terms: as UTF-8, each once."""

    def __init__(self, terms: list[bytes]):
        self.terms = terms
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "_automaton": None}  # built once per task

    def count(self, text: bytes) -> tuple[int, Counter[int]]:
        """How many terms a text has, and how often it holds each known one."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for number, term in enumerate(self.terms):
                self._automaton.add_word(f" {term.decode('latin-1')} ", number)
            self._automaton.make_automaton()
        plain = plain_terms(text)
        hits = self._automaton.iter(plain.decode("latin-1")) if self.terms else ()
        return len(plain.split()), Counter(number for _, number in hits)


class Ranking:
    """Scores documents for queries and keeps the best `most` of each.

    holders: for each term, the queries that hold it. weights: each term's
    weight. docs, total_terms: documents with a term, and all their terms."""

    def __init__(self, holders: list[list[int]], weights: list[int], queries: int, docs: int, total_terms: int, most: int):
        self.sizes = np.array([len(h) for h in holders], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.array([q for h in holders for q in h], dtype=np.int64)
        self.weights = np.array(weights, dtype=np.int64)
        self.queries, self.docs, self.total_terms, self.most = queries, docs, total_terms, most
        self.best = np.zeros((3, 0), dtype=np.int64)  # query, score, document
        self.least = np.ones(queries, dtype=np.int64)  # a score below cannot enter

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, hits: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """hits: number of different known terms per document, whose numbers and
        occurrences follow each other in `terms` and `times`."""
        step = max(1, SCORE_CELLS // max(1, self.queries))
        ends = np.concatenate([[0], np.cumsum(hits)])
        for a in range(0, len(doc_ids), step):
            b = min(a + step, len(doc_ids))
            part = slice(ends[a], ends[b])
            self._add(doc_ids[a:b], lengths[a:b], np.repeat(np.arange(b - a), hits[a:b]), terms[part], times[part])

    def _add(self, doc_ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        length = 10 + 90 * lengths * self.docs // self.total_terms  # 100 for a document of average length
        points = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[docs]))
        sizes = self.sizes[terms]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        query = self.holders[np.repeat(self.starts[terms], sizes) + place]
        scores = np.zeros(len(doc_ids) * self.queries, dtype=np.int64)
        np.add.at(scores, np.repeat(docs, sizes) * self.queries + query, np.repeat(points, sizes))
        scores = scores.reshape(len(doc_ids), self.queries)
        doc, query = np.nonzero(scores >= self.least)
        found = np.concatenate([self.best, [query, scores[doc, query], doc_ids[doc]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.best = found[:, rank < self.most]
        full = found[:, rank == self.most - 1]
        self.least[full[0]] = full[1]


def _term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document with a term: its length in terms, and the known ones it holds."""
    scan = TermScan(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                found = [scan.count(text) for text in rows["text"].to_pylist()]
                counted = pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                    pa.array([list(c.keys()) for _, c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for _, c in found], pa.list_(pa.int32())),
                ], names=["doc_id", "n_terms", "terms", "times"])
                yield counted

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = texts.where("doc_id is not null and text is not null").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, times array<int>")
    return counts.where("n_terms > 0")


def _ranked(docs: DataFrame, queries: dict[int | None, list[str]], most: int) -> DataFrame:
    holders: dict[bytes, list[int]] = {}
    for number, texts in enumerate(queries.values()):
        for term in sorted({t for text in texts for t in plain_terms(text.encode()).split()}):
            holders.setdefault(term, []).append(number)
    counts = pin(_term_counts(docs, list(holders)), "term-counts")
    figures = counts.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per query term
    weights = [math.floor(1000 * math.log((2 * figures["docs"] + 2) / (2 * held.get(n, 0) + 1))) for n in range(len(holders))]
    ids = pa.array(list(queries), pa.int64())
    made = list(holders.values()), weights, len(queries), figures["docs"], figures["terms"], most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*made)
        for batch in batches:
            terms, times = batch["terms"], batch["times"]
            ranking.add(batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy(), terms.value_lengths().to_numpy().astype(np.int64),
                        terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
        query, score, doc = ranking.best
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    return counts.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_matches(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The `most` best documents (doc_id, text) for each query (item_id, text),
    as item_id, rank, doc_id and score. Equal scores rank by ascending doc_id.

    A document needs a score above 0, hence a term in common. Null texts hold no
    terms. Rows that share an item_id are one query with the terms of them all.
    Documents without an id are left out; repeated rows rank as often as they
    occur. Other columns play no part."""
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        texts: dict[int | None, list[str]] = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item_id, []).append(text)
        found.append(_ranked(docs, texts, most))
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    folder = folder.rstrip("/")
    return ranked_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
