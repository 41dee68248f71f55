"""Aligning the tokens of two tokenizers over the same texts.

Both cut a text into tokens that end at certain bytes. Merging the two sorted
lists of ends shows where tokens overlap and where both vocabularies cut at the
same byte; such shared cuts divide the tokens into groups. The merge is split
along diagonals of its path: a binary search on each diagonal finds how many ends
of either side come before it, which gives pieces of equal work that need nothing
from each other. All pieces of a run of texts advance together in numpy, and what
they emit is stitched into groups that may span pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.wordpieces import byte_letters
from marea.session import pin

# Texts are aligned in runs of about this many characters; a longer text forms a
# run of its own.
RUN_CHARS = 1 << 18

# Ends that a piece of the merge takes.
PIECE = 256

# Documents whose links a task looks up at once.
BATCH_ROWS = 128

# Pairs of linked tokens sent to every task. Pairs beyond are rare ones and are
# joined instead.
SHARED_PAIRS = 1_000_000


class ByteTokenizer:
    """A byte-level vocabulary file. Special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        if model["type"] != "BPE" or parts["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or parts["normalizer"]:
            raise ValueError(f"{path} is not a byte-level vocabulary")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        made = [model["vocab"][a + b] for a, b in pairs]
        if made != sorted(made):
            raise ValueError(f"{path} does not number its tokens in the order of its merges")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in model["vocab"].items()}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, special_tokens={},
                                          mergeable_ranks={token: i for i, token in self.tokens.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


# The words that byte-level vocabularies are applied to.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PieceTokenizer:
    """A sentence-piece model file that puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        self.tokens = {i: bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.model.id_to_piece, range(size)))}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """Which elements of the merged order of two ascending arrays come from `a`.
    Of equal elements, that of `a` comes first."""
    total = len(a) + len(b)
    cuts = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(cuts - len(b), 0), np.minimum(cuts, len(a))
    while (low < high).any():  # on each diagonal, how many elements of `a` come before it
        middle = (low + high) // 2
        open_ = low < high
        before = np.zeros(len(cuts), dtype=bool)
        before[open_] = a[middle[open_]] <= b[(cuts - 1 - middle)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low[:-1].copy(), (cuts - low)[:-1]
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)
    from_a = np.zeros(len(i) * piece, dtype=bool).reshape(-1, piece)
    for step in range(min(piece, total)):  # every piece takes its next element
        take = a[i] <= b[j]
        from_a[:, step] = take
        i = np.minimum(i + take, len(a) - 1)
        j = np.minimum(j + ~take, len(b) - 1)
    return from_a.reshape(-1)[:total]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and in `b` of the ends that stand in both. Each array ascends
    without repeats."""
    from_a = merge_path(a, b)
    i = np.cumsum(from_a) - 1  # last element of `a` so far
    j = np.flatnonzero(~from_a)
    i = i[j]
    shared = (i >= 0) & (a[i] == b) if len(a) else np.zeros(len(b), dtype=bool)
    return i[shared], np.flatnonzero(shared)


class Aligner:
    """Aligns texts under two tokenizers, each with `encode` (texts to ids) and
    `tokens` (id to bytes), that both read a space before the text."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.sides = a, b
        self._tables = None

    def __getstate__(self) -> dict:
        return {"sides": self.sides, "_tables": None}  # built once per task

    def _prepare(self) -> None:
        self._tables = []
        for side in self.sides:
            size = max(side.tokens) + 1
            lengths = np.array([len(side.tokens.get(i, b"")) for i in range(size)], dtype=np.int64)
            self._tables.append((size, lengths))
        size = max(size for size, _ in self._tables)
        self._written = [f"{mark}{i}" for mark in ("", ",", ";", "|") for i in range(size)]
        self._size = size

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """Per text: n_a, n_b, groups and links, as `align_tokens` describes them."""
        if self._tables is None:
            self._prepare()
        given = [text or "" for text in texts]
        ids = [side.encode(given) for side in self.sides]
        for row, text in enumerate(given):
            whole = f" {text}".encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, found[row])) != whole for side, found in zip(self.sides, ids, strict=True)):
                ids[0][row] = ids[1][row] = []
        counts = [np.fromiter(map(len, found), np.int64, len(found)) for found in ids]
        a, b = (np.fromiter((i for row in found for i in row), np.int64, n.sum()) for found, n in zip(ids, counts, strict=True))
        (_, a_bytes), (_, b_bytes) = self._tables
        ends_a, ends_b = shared_ends(np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b]))
        groups = self._groups(a, b, counts, ends_a, ends_b)
        link_ends = np.searchsorted(ends_a, np.cumsum(counts[0]))  # a text's last tokens always end together
        offsets = pa.array(np.concatenate([[0], link_ends]), pa.int32())
        links = pa.StructArray.from_arrays([pa.array(a[ends_a], pa.int32()), pa.array(b[ends_b], pa.int32())], names=["a", "b"])
        return pa.StructArray.from_arrays([
            pa.array(counts[0]), pa.array(counts[1]), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)],
            names=["n_a", "n_b", "groups", "links"])

    def _groups(self, a: np.ndarray, b: np.ndarray, counts: list[np.ndarray], ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
        """The ids of each text's groups, those of a group together."""
        first_a, first_b = (np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends for ends in (ends_a, ends_b))
        marks_a, marks_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
        marks_a[first_a], marks_b[first_b] = 2, 3
        starts = np.cumsum(counts[0]) - counts[0]
        marks_a[starts[counts[0] > 0]] = 0
        sizes_a, sizes_b = (np.diff(first, append=len(side)) for first, side in ((first_a, a), (first_b, b)))
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(first_b, sizes_a)] = a + marks_a * self._size
        order[np.arange(len(b)) + np.repeat(ends_a + 1, sizes_b)] = b + marks_b * self._size
        written = self._written
        ends = np.cumsum(counts[0] + counts[1])
        return ["".join(map(written.__getitem__, order[start:end].tolist()))
                for start, end in zip(ends - counts[0] - counts[1], ends, strict=True)]


def _runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= RUN_CHARS:
            yield start, row + 1
            start, size = row + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, a: ByteTokenizer, b: PieceTokenizer) -> DataFrame:
    """`docs` (text, any other columns) with the alignment of its tokens:

    n_a, n_b: tokens of either side; groups: their ids, as in `1,2|7;3|8,9`, where
    `;` stands at each byte at which both sides end a token; links: the two tokens
    that end there. Null and empty texts have no tokens, nor have texts that one
    side doesn't give back byte by byte. The result replaces columns of these names."""
    made = ["n_a", "n_b", "groups", "links"]
    kept = [c for c in docs.columns if c not in (*made, "text")]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*kept, "text").schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(Aligner(a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in _runs(texts):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, *shared.value.align(texts[start:end]).flatten()],
                                                 names=[*kept, "text", *made])

    return docs.select(*kept, "text").mapInArrow(
        run, f"{fields}n_a long, n_b long, groups string, links array<struct<a:int,b:int>>")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked, and whether no token is linked with its b more often."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").count()
    pairs = pin(pairs, "token-pairs")
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """`aligned` (links, any other columns) with n_best, the number of a row's
    links whose pair is the most frequent for its b in all rows, ties included,
    and count_sum, the sum of their pairs' frequencies.

    Frequent pairs, of which there can only be a bounded number, are sent to every
    task. Where rare ones are left, they are joined."""
    spark = aligned.sparkSession
    kept = [c for c in aligned.columns if c not in ("n_best", "count_sum", "row_id")]
    rows = pin(aligned.select(*kept, F.monotonically_increasing_id().alias("row_id")), "aligned")
    counts = pin(_pair_counts(rows), "pair-counts")
    size = counts.agg(F.count("*").alias("pairs"), F.sum("count").alias("links")).first()
    least = 0 if size["pairs"] <= SHARED_PAIRS else size["links"] // SHARED_PAIRS + 1
    frequent = counts.where(F.col("count") >= least).toArrow()  # at most SHARED_PAIRS rows
    keys = frequent["a"].to_numpy().astype(np.int64) << 32 | frequent["b"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], frequent["count"].to_numpy()[order], frequent["best"].to_numpy()[order]))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields if f.name != "links")
    others = [c for c in rows.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                sizes = batch["links"].value_lengths().fill_null(0).to_numpy()
                a, b = (side.to_numpy().astype(np.int64) for side in batch["links"].flatten().flatten())
                row = np.repeat(np.arange(batch.num_rows), sizes)
                place = np.searchsorted(keys, a << 32 | b)
                known = np.append(keys, -1)[place] == a << 32 | b
                sums = np.zeros((2, batch.num_rows), dtype=np.int64)
                np.add.at(sums[0], row[known], best[place[known]])
                np.add.at(sums[1], row[known], counts[place[known]])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(sums[0]), pa.array(sums[1])],
                                                 names=[*others, "n_best", "count_sum"])

    summed = rows.select(*others, "links").mapInArrow(run, f"{fields}n_best long, count_sum long")
    if least:
        links = rows.select("row_id", F.explode("links").alias("link")).select("row_id", "link.a", "link.b")
        rare = links.join(counts.where(F.col("count") < least), ["a", "b"]).groupBy("row_id").agg(
            F.sum("best").alias("rare_best"), F.sum("count").alias("rare_sum"))
        summed = (summed.join(rare, "row_id", "left")
                  .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))))
    return summed.select(*(c for c in kept if c != "links"), "n_best", "count_sum")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and a sentence-piece vocabulary
    align: numbers of tokens, groups and links, the groups' digest, and how common
    the document's links are in all documents.

    `tokenizers` is the folder with the vocabulary files, by default that named
    in TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, ByteTokenizer(os.path.join(tokenizers, "byte_bpe_50k.json")),
                           PieceTokenizer(os.path.join(tokenizers, "piece_bpe_32k.model")))
    links = F.size("links").cast("long")
    digests = aligned.select("doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "links",
                             F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return link_support(digests).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
