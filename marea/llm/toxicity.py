"""Toxicity scores from subword embeddings.

Every word is cut into letter sequences of three to five, its borders
included. A text is the average of their vectors, and a linear softmax turns
the average into a probability. Vectors and softmax are trained together in
numpy. A misspelt word still shares most of its sequences, and so its vectors,
with the word it imitates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.letters import gram_hashes, letter_runs, symbols_of

SUBWORDS = (3, 4, 5)


@dataclass(frozen=True)
class Training:
    """most_texts: labelled texts per class that training uses at most, about.
    gain: factor on the average vector, which is small where one word in a
    hundred counts."""

    most_texts: int = 5000
    buckets: int = 1 << 18
    width: int = 8
    gain: float = 100.0
    epochs: int = 15
    batch: int = 500
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 11


def subwords(texts: Sequence[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every subword, and the offsets of each text's subwords."""
    symbols, starts = symbols_of(texts)
    symbols = np.append(symbols, np.uint64(0))
    inside = symbols > 0
    positions = np.arange(len(symbols))
    # The last border before each position, where its word began.
    border = np.maximum.accumulate(np.where(inside, 0, positions))
    before = np.concatenate([[0], border[:-1]])
    places, hashes = [], []
    for n in SUBWORDS:
        ends = np.flatnonzero((positions - before >= n - 1) & (inside | np.concatenate([[False], inside[:-1]])))
        places.append(ends)
        hashes.append(gram_hashes(symbols, ends, n) % np.uint64(buckets))
    places = np.concatenate(places)
    # A border belongs to the text of the word that it ends.
    owner = np.searchsorted(starts, places - 1, side="right") - 1
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(texts))
    return np.concatenate(hashes)[order].astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


class ToxicityModel:
    """`table` holds, per bucket, what its vector adds to the log odds."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table.astype(np.float32), bias

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        found, ends = subwords(texts, len(self.table))
        counts = np.diff(ends)
        sums = np.zeros(len(texts))
        if len(found):
            sums[counts > 0] = np.add.reduceat(self.table[found], ends[:-1][counts > 0], dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -30, 30)))


def fit(texts: Sequence[str], toxic: Sequence[int], toxic_share: float, training: Training) -> ToxicityModel:
    """Trains vectors and softmax by Adam. `toxic_share` is the share of toxic
    texts where the model will be used; the sample may hold more of them."""
    labels = np.asarray(toxic, dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1), 30.0 if labels.any() else -30.0)
    sizes, buckets, values = [], [], []
    for run in letter_runs(list(texts)):
        found, ends = subwords(run, training.buckets)
        owner = np.repeat(np.arange(len(run)), np.diff(ends))
        pairs, counts = np.unique(owner * training.buckets + found, return_counts=True)
        sizes.append(np.bincount(pairs // training.buckets, minlength=len(run)))
        buckets.append((pairs % training.buckets).astype(np.int32))
        values.append((training.gain * counts / np.diff(ends)[pairs // training.buckets]).astype(np.float32))
    buckets, values = np.concatenate(buckets), np.concatenate(values)
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    rng = np.random.default_rng(training.seed)
    vectors = rng.normal(0, 0.1, (training.buckets, training.width)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (training.width, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    step = 0
    for _ in range(training.epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // training.batch)):
            sizes = first[chosen + 1] - first[chosen]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            picked = np.repeat(first[chosen] - starts[:-1], sizes) + np.arange(starts[-1])
            owner, used, weight = np.repeat(np.arange(len(chosen)), sizes), buckets[picked], values[picked]
            heads = vectors @ softmax
            logits = np.stack([np.bincount(owner, weight * heads[used, c], len(chosen)) for c in (0, 1)], axis=1) + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            seen = np.stack([np.bincount(used, weight * error[owner, c], training.buckets) for c in (0, 1)], axis=1).astype(np.float32)
            slopes = (seen @ softmax.T + training.decay * vectors, vectors.T @ seen, error.sum(axis=0))
            step += 1
            for slot, slope in zip(state, slopes, strict=True):
                parameter, mean, square = slot
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                parameter -= training.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    seen = np.zeros(training.buckets, dtype=bool)
    seen[buckets] = True
    table = np.where(seen, (vectors @ (softmax[:, 1] - softmax[:, 0])), 0) * training.gain
    share = labels.mean()
    shift = np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return ToxicityModel(table, float(bias[1] - bias[0] + shift))


def _sample(labelled: DataFrame, key: str, most: int) -> tuple[DataFrame, float]:
    """About `most` rows per class, picked by a hash of `key`, and the share of
    toxic rows among all. Rows without a label don't count."""
    usable = labelled.where(F.col("toxic").isin(0, 1))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    picked = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, most / counts.get(1, 1)).otherwise(most / counts.get(0, 1))
    return usable.where(picked < share), counts.get(1, 0) / max(1, sum(counts.values()))


def _learn(sample: DataFrame, toxic_share: float, training: Training) -> ToxicityModel:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(b["text"].to_pylist(), b["toxic"].to_pylist(), strict=True))
        model = fit([t for t, _ in rows], [x for _, x in rows], toxic_share, training)
        yield pa.RecordBatch.from_arrays([pa.array([model.table.tobytes()]), pa.array([model.bias])], names=["table", "bias"])

    # The sample has a bounded size, so one task holds it; only the model comes back.
    texts = sample.select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    learned = texts.repartition(1).mapInArrow(learn, "table binary, bias double").first()
    return ToxicityModel(np.frombuffer(learned["table"], np.float32), learned["bias"]) if learned else fit([], [], 0, training)


def train(labelled: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fits a model on about `most_texts` texts per class of `labelled` (text, toxic)."""
    return _learn(*_sample(labelled, "text", training.most_texts), training)


def train_on_labels(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """As `train`, for texts in `docs` (doc_id, text) and classes in `labels`
    (doc_id, toxic; one row per document). Labels are picked before they meet
    the texts, so the join sends a bounded table to the documents."""
    sample, toxic_share = _sample(labels.select("doc_id", "toxic"), "doc_id", training.most_texts)
    return _learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), toxic_share, training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` (text, any other columns) with toxicity, the probability that a
    text is toxic; it replaces a column of that name. Texts without letters
    get the same score as each other, that of a text nothing is known of."""
    kept = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(run) for run in letter_runs(batch["text"].to_pylist())]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores)], names=[*kept, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    return docs.select(*kept).mapInArrow(score, f"{fields}, toxicity double")


def learned_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model of a folder's labels, but for the fifth that is held out."""
    folder = folder.rstrip("/")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return train_on_labels(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learned_toxicity(spark, folder))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
