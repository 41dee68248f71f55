"""Benchmark decontamination: finds test items inside documents, small edits included.

Both sides are compared as lower-case words with single spaces. An item may
differ in a share of its characters, as typos do, or in a few whole words of any
length. Cut into one piece more than either budget allows errors, at least one
piece must stand in the document unchanged. An Aho-Corasick automaton finds all
pieces in one pass, and Myers' bit-parallel edit distance checks the text around
each hit, by characters or by words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.letters import letter_runs, plain_words

# Items are sent to the tasks in blocks of about this many characters. Each
# block takes a pass over the documents.
BLOCK_CHARS = 20_000_000

# Thai, Lao, kana and Chinese characters, whose words stand without spaces between them.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


@dataclass(frozen=True)
class Item:
    """errors: characters that may differ. word_errors: whole words that may."""

    item_id: int
    text: str
    errors: int
    word_errors: int = 0
    verbatim: bool = False  # found only as it stands, between the borders of words

    def pieces(self) -> Iterator[tuple[int, str, bool]]:
        """Start and text of errors + 1 pieces of about the same length, then
        of word_errors + 1 pieces of whole words, whose start counts words."""
        for a, b in () if self.verbatim else _cuts(len(self.text), self.errors + 1):
            yield a, self.text[a:b], False
        words = self.text.split(" ")
        for a, b in _cuts(len(words), self.word_errors + 1):
            yield a, " ".join(words[a:b]), True


def _cuts(length: int, pieces: int) -> Iterator[tuple[int, int]]:
    return ((length * i // pieces, length * (i + 1) // pieces) for i in range(pieces))


def edit_distance_within(item: Sequence[str], text: Sequence[str], errors: int) -> int | None:
    """The least edit distance between `item` and any part of `text`, or None
    above `errors`. Keeps a column of the distance table in the bits of two
    integers."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = distance
    for left, c in zip(range(len(text) - 1, -1, -1), text, strict=True):
        equal = at.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises = down | (full & ~(diagonal | up))
        falls = up & diagonal
        if rises & top:
            distance += 1
        elif falls & top:
            distance -= 1
            if distance < best:
                best = distance
        elif distance - left > errors and best > errors:
            return None  # the rest of the text is too short to make up for it
        rises = (rises << 1) & full
        falls = (falls << 1) & full
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
    return best if best <= errors else None


def _distance_by_words(item: Item, words: list[str], at: int) -> int | None:
    """The characters in which `item` differs from the words around place
    `at`, or None when more than its word_errors words differ."""
    wanted = item.text.split(" ")
    part = words[max(0, at - item.word_errors):at + len(wanted) + item.word_errors]
    if edit_distance_within(wanted, part, item.word_errors) is None:
        return None
    return edit_distance_within(item.text, " ".join(part), len(item.text))


class LeakFinder:
    def __init__(self, items: list[Item]):
        self.items = items
        by_piece: dict[str, list[tuple[int, int, bool]]] = {}
        for number, item in enumerate(items):
            for start, piece, whole in item.pieces():
                by_piece.setdefault(piece, []).append((number, start, whole))
        self.by_piece = by_piece
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}  # built once per task

    def find(self, words: str) -> list[tuple[int, int]]:
        """(item_id, differing characters) of the items in a text of plain words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, places in self.by_piece.items():
                self._automaton.add_word(piece, (len(piece), places))
            self._automaton.make_automaton()
        found: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()  # items and the characters they were laid on
        compared: set[tuple[int, int]] = set()  # items and the words they were laid on
        split, starts = [], []
        for last, (length, places) in self._automaton.iter(words) if self.by_piece else ():
            for number, start, whole in places:
                item = self.items[number]
                if whole:
                    first = last + 1 - length
                    if found.get(number) == 0 or words[max(0, first - 1):first].strip() or words[last + 1:last + 2].strip():
                        continue
                    if not split:
                        split = words.split(" ")
                        starts = list(accumulate((len(w) + 1 for w in split), initial=0))
                    at = bisect_left(starts, first) - start
                    if (number, at) not in compared:
                        compared.add((number, at))
                        distance = _distance_by_words(item, split, at)
                        if distance is not None:
                            found[number] = min(distance, found.get(number, distance))
                    continue
                at = last + 1 - length - start
                if found.get(number) == 0 or (number, at) in checked:
                    continue
                checked.add((number, at))
                part = words[max(0, at - item.errors):max(0, at + len(item.text) + item.errors)]
                distance = 0 if item.text in part else edit_distance_within(item.text, part, item.errors)
                if distance is not None:
                    found[number] = min(distance, found.get(number, distance))
        return [(self.items[n].item_id, d) for n, d in sorted(found.items())]


def searched_item(item_id: int | None, text: str, error_rate: float, least_words: int, word_errors: int) -> Item:
    """How an item of plain words is looked for. In scripts without spaces two
    characters count as a word, and their words have no borders to keep to."""
    words = text.count(" ") + 1
    if UNSPACED.search(text):
        enough = len(text) >= 2 * least_words
        return Item(item_id, text, int(error_rate * len(text)) if enough else 0)
    if words < least_words:
        return Item(item_id, text, 0, verbatim=True)
    return Item(item_id, text, int(error_rate * len(text)), min(word_errors, words - least_words))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, least_words: int = 5,
                    word_errors: int = 2) -> DataFrame:
    """`docs` (text, any other columns) with leaks, an array of (item_id,
    errors) for each item of `benchmark` (item_id, text) that the text holds.

    An item counts as held when at most `error_rate` of its characters
    differ, or at most `word_errors` whole words, of any length, while
    `least_words` others stay. `errors` counts characters. Items of fewer than
    `least_words` words must stand in the text as they are. Null and empty texts
    hold nothing, and items without a letter or digit are held by nothing. Items
    that share an id or a text are each listed. The result replaces a column named
    leaks."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    kept = [c for c in docs.columns if c != "leaks"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))
    result = docs.select(*kept, F.array().cast("array<struct<item_id:bigint,errors:int>>").alias("leaks"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted((r["item_id"] is None, r["item_id"] or 0, words)
                       for r, words in zip(rows, plain_words([r["text"] for r in rows]), strict=True))
        finder = LeakFinder([searched_item(None if missing else i, t, error_rate, least_words, word_errors) for missing, i, t in texts if t])

        def search(batches: Iterator[pa.RecordBatch], finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (words for run in letter_runs(batch["text"].to_pylist()) for words in plain_words(run))
                leaks = [[*before, *({"item_id": i, "errors": e} for i, e in finder.find(words))]
                         for before, words in zip(batch["leaks"].to_pylist(), texts, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(leaks, leak)], names=[*kept, "leaks"])

        result = result.mapInArrow(search, f"{fields}, leaks array<struct<item_id:bigint,errors:int>>")
    return result


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and with how many errors."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.errors")
