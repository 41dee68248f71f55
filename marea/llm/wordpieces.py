"""Byte-pair encoding of words through a token automaton, and decoding by its labels.

The merges of a vocabulary are compiled into a deterministic automaton whose arcs
are tokens: it accepts exactly those token sequences that applying all merges in
order can leave behind. It starts as one state that every single symbol loops on.
A merge of u and v adds a gadget: the state after u is replaced by a copy without
the arc v, and wherever u and v could follow each other, an arc for the joined
token leads to where they led. A copy differs from its original in one arc, so the
tables hold that arc alone and what each token was joined from.

A word has exactly one path through the automaton that spells it. Encoding finds
this path from table lookups, one end position after the other; no merge is
applied to a word. Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# A task forgets its encoded words once it holds this many.
KNOWN_WORDS = 1_000_000

# Rows that a task turns into one Arrow batch.
BATCH_ROWS = 256

# Characters that every Unicode version since 4.0 sorts, folds and composes in
# the same way: Latin, Greek, Cyrillic, general punctuation, kana, the older
# Chinese characters and Korean syllables.
SETTLED = regex.compile("[\0-ԯ‐-⁞぀-ヿ一-龥가-힣]*")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte:
    itself where it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class TokenAutomaton:
    """symbols: tokens that no merge makes. merges: pairs of tokens, first merge
    first, each of tokens known by then and making a new one.

    The state after a token is named by the token. As it was after `merge`
    merges, it lacks the arcs that the merges of this token up to then took."""

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]):
        self.arcs = {s: i for i, s in enumerate(symbols)}
        self.labels = list(symbols)
        self.made = array("i", [0] * len(symbols))  # number of the merge that made a token
        self.first = array("i", [-1] * len(symbols))  # what it joined
        self.second = array("i", [-1] * len(symbols))
        self.taken: dict[tuple[int, int], int] = {}  # number of the merge that took an arc from a state
        self.unused = set()
        for number, (first, second) in enumerate(merges, 1):
            self._merge(number, self.arcs[first], self.arcs[second], first + second)
        # Each opening of a label, with its token if it is a whole label, else -1.
        self.openings = {label[:end]: -1 for label in self.labels for end in range(1, len(label) + 1)}
        self.openings |= {label: token for label, token in self.arcs.items() if token not in self.unused}

    def _merge(self, number: int, first: int, second: int, joined: str) -> None:
        if joined in self.arcs:
            raise ValueError(f"two merges make {joined!r}")
        token = len(self.labels)
        if first in self.unused or second in self.unused or not self.has_arc(first, second, number - 1):
            self.unused.add(token)  # the pair never meets
        self.arcs[joined] = token
        self.labels.append(joined)
        self.made.append(number)
        self.first.append(first)
        self.second.append(second)
        self.taken[first, second] = number

    def has_arc(self, state: int, token: int, merge: int) -> bool:
        """Whether `token` may follow the token `state` after `merge` merges."""
        made, taken = self.made, self.taken
        while taken.get((state, token), merge + 1) > merge:
            if made[state] == made[token] == 0:
                return True
            if made[token] >= made[state]:  # its arc was laid beside that of its first part
                merge = made[token]
                token = self.first[token]
            else:  # the state began as the one after its second part, before the merge
                merge = made[state] - 1
                state = self.second[state]
        return False

    def _arcs_at(self, word: str, start: int, ending: str) -> list[tuple[int, int]]:
        """End and token of each label that stands at `start`, longest last."""
        found = []
        openings, size = self.openings, len(word)
        for end in range(start + 1, size):
            token = openings.get(word[start:end])
            if token is None:
                return found
            if token >= 0:
                found.append((end, token))
        token = openings.get(word[start:] + ending, -1)
        if token >= 0:
            found.append((size, token))
        return found

    def path(self, word: str, ending: str = "") -> list[int]:
        """The arcs that spell `word`, whose last symbol carries `ending`.

        Long tokens are tried first. As only one path leads to each place in the
        word, a place that proves a dead end is never entered again."""
        path: list[int] = []
        open_arcs = [self._arcs_at(word, 0, ending)] if word else []
        entered = set()
        while open_arcs:
            if not open_arcs[-1]:
                open_arcs.pop()
                if path:
                    path.pop()
                continue
            end, arc = open_arcs[-1].pop()
            if end in entered or (path and not self.has_arc(path[-1], arc, len(self.labels))):
                continue
            path.append(arc)
            if end == len(word):
                return path
            entered.add(end)
            open_arcs.append(self._arcs_at(word, end, ending))
        if word:
            raise ValueError(f"no tokens spell {word!r}")
        return path


class WordVocabulary:
    """A tokenizer file's vocabulary of lower-case words with marked ends: words
    are split by the file's pattern, white space is dropped, and special tokens
    in a text stand for themselves."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, steps = parts["model"], parts["pre_tokenizer"].get("pretokenizers", [])
        folding = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        if (model["type"] != "BPE" or parts["decoder"] or folding != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]
                or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
            raise ValueError(f"{path} is not a vocabulary of lower-case words")
        self.pattern = steps[0]["pattern"]["Regex"]
        self.ending = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = {a + b for a, b in merges}
        self.automaton = TokenAutomaton([t for t in model["vocab"] if t not in made], merges)
        self.ids = array("i", [model["vocab"][label] for label in self.automaton.labels])
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.labels = dict(zip(self.ids, self.automaton.labels, strict=True)) | {i: t for t, i in self.specials.items()}
        self.library = Tokenizer.from_file(path)
        self._prepare()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._prepare()

    def _prepare(self) -> None:
        self._letters = dict(enumerate(byte_letters()))
        self._words = regex.compile(self.pattern)
        self._split = Split(Regex(self.pattern), "removed", invert=True)
        self._special = regex.compile("|".join(f"({regex.escape(t)})" for t in self.specials) or r"(?!)")
        self._known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens. Characters whose class has
        changed between Unicode versions are left to the tokenizer library."""
        if not SETTLED.fullmatch(text):
            return [word for word, _ in self._split.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        text = unicodedata.normalize("NFC", text)
        return self._words.findall(text.replace("Σ", "σ").lower())  # lower() alone writes ς at a word's end

    def _learn(self, word: str) -> bytes:
        if len(self._known) >= KNOWN_WORDS:
            self._known.clear()
        symbols = word.encode().decode("latin-1").translate(self._letters)
        found = array("I", [self.ids[arc] for arc in self.automaton.path(symbols, self.ending)])
        self._known[word] = found.tobytes()
        return self._known[word]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known, out = self._known, []
        for part in self._special.split(text):
            if part in self.specials:
                out.append(array("I", [self.specials[part]]).tobytes())
            elif part:
                out += [known.get(word) or self._learn(word) for word in self.words(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, array("I", ids)))


def _with_column(df: DataFrame, source: str, into: str, kind: str, vocabulary: WordVocabulary, method: str) -> DataFrame:
    """`df` with column `into` made from column `source`, a null giving null."""
    kept = [c for c in df.columns if c != into]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.select(*kept).schema.fields)
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]
    df = df.select(*kept, F.col(source).alias(into))
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # a Python worker keeps it, words included, between tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(shared.value, method)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                made = pa.array([None if v is None else convert(v) for v in rows[into].to_pylist()], arrow)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), made], names=[*kept, into])

    return df.mapInArrow(run, f"{fields}`{into}` {kind}")


def encode_texts(docs: DataFrame, vocabulary: WordVocabulary, source: str = "text", into: str = "ids") -> DataFrame:
    """`docs` with the token ids of its texts in column `into`, as files of token
    ids hold them: little-endian unsigned 32-bit integers, one after another.

    A null text gives null, a text without words no ids. `into` replaces a
    column of that name."""
    return _with_column(docs, source, into, "binary", vocabulary, "encode")


def decode_ids(docs: DataFrame, vocabulary: WordVocabulary, source: str = "ids", into: str = "decoded") -> DataFrame:
    """`docs` with the tokens of column `source` as text, separated by spaces
    and with their word-end marks. A null gives null."""
    return _with_column(docs, source, into, "string", vocabulary, "decode")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, the number and the digest of its token ids, and the digest
    of the text that they decode to. A null text counts as an empty one.

    `tokenizers` is the folder with the vocabulary files, by default that named
    in TOKENIZER_DIR."""
    vocabulary = WordVocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    encoded = encode_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), vocabulary)
    decoded = decode_ids(encoded.select("doc_id", "ids"), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
