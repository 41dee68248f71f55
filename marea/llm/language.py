"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of letter sequences. A
text belongs to the language that gives it the lowest cross-entropy per
letter. A text that even this language explains worse than nearly all of its
own held-back texts is marked as not accepted.

The models share one sorted array of n-gram hashes per order, with a column of
log probabilities per language, so a letter costs one search for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.letters import gram_hashes, letter_runs, symbols_of

ORDER = 4
UNKNOWN = "und"


class CharModels:
    """Interpolated Kneser-Ney models of several languages.

    For order n, `grams[n]` are the sorted hashes seen in any language and
    `logs[n]` their log probabilities by language. `contexts[n]` and
    `backoffs[n]` hold what a context leaves for letters not seen after it."""

    def __init__(self, texts: dict[str, Sequence[str]]):
        self.languages = sorted(texts)
        seen = {}
        for language in self.languages:
            symbols, _ = symbols_of(texts[language])
            seen[language] = self._counts(symbols)
        self.grams, self.logs, self.contexts, self.backoffs = {}, {}, {}, {}
        letters = {g for s in seen.values() for g in s[1][0].tolist()}
        lower = None
        for n in range(1, ORDER + 1):
            hashes = np.concatenate([s[n][0] for s in seen.values()])
            grams, first = np.unique(hashes, return_index=True)
            context = np.concatenate([s[n][2] for s in seen.values()])[first]
            suffix = np.concatenate([s[n][3] for s in seen.values()])[first]
            contexts = np.unique(context)
            probability = np.zeros((len(grams), len(seen)))
            backoff = np.ones((len(contexts), len(seen)))
            for column, (hashes, counts, own_context, _) in enumerate(s[n] for s in seen.values()):
                ones, twos = (counts == 1).sum(), (counts == 2).sum()
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                at = np.searchsorted(contexts, own_context)
                total = np.bincount(at, counts, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                known = total > 0
                backoff[known, column] = discount * kinds[known] / total[known]
                probability[np.searchsorted(grams, hashes), column] = (counts - discount) / total[at]
            below = 1 / (len(letters) + 1) if n == 1 else lower[np.searchsorted(self.grams[n - 1], suffix)]
            lower = probability + backoff[np.searchsorted(contexts, context)] * below
            self.grams[n], self.logs[n] = grams, np.log(lower).astype(np.float32)
            self.contexts[n], self.backoffs[n] = contexts, np.log(backoff).astype(np.float32)
        self.floor = -np.float32(np.log(len(letters) + 1))

    @staticmethod
    def _counts(symbols: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
        """By order: n-grams, their counts, contexts and suffixes. Below the
        highest order, a count is the number of different letters before."""
        ends = np.flatnonzero(symbols)
        out, count = {}, None
        for n in range(ORDER, 0, -1):
            grams, first, plain = np.unique(gram_hashes(symbols, ends, n), return_index=True, return_counts=True)
            counts = plain if count is None else count[np.searchsorted(count_of, grams)]
            at = ends[first]
            context = gram_hashes(symbols, at - 1, n - 1)
            suffix = gram_hashes(symbols, at, n - 1)
            out[n] = grams, counts, context, suffix
            count_of, count = np.unique(suffix, return_counts=True)
        return out

    def entropies(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter in nats, by text and language, and the number of letters."""
        symbols, starts = symbols_of(texts)
        ends = np.flatnonzero(symbols)
        logs = np.zeros((len(ends), len(self.languages)), dtype=np.float32)
        open_ = np.arange(len(ends))
        for n in range(ORDER, 0, -1):
            if not len(open_):
                break
            wanted = gram_hashes(symbols, ends[open_], n)
            at = np.minimum(np.searchsorted(self.grams[n], wanted), len(self.grams[n]) - 1)
            hit = self.grams[n][at] == wanted
            logs[open_[hit]] += self.logs[n][at[hit]]
            open_ = open_[~hit]
            context = gram_hashes(symbols, ends[open_] - 1, n - 1)
            at = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
            known = self.contexts[n][at] == context
            logs[open_[known]] += self.backoffs[n][at[known]]
        logs[open_] += self.floor
        bounds = np.searchsorted(ends, starts)
        letters = np.diff(bounds)
        sums = np.zeros((len(texts), len(self.languages)))
        filled = letters > 0
        if filled.any():
            sums[filled] = np.add.reduceat(logs, bounds[:-1][filled], axis=0, dtype=np.float64)
        return -sums / np.maximum(letters, 1)[:, None], letters


class LanguageIdentifier:
    """Models fitted on labelled texts, of which every fifth is held back to
    calibrate the confidence and the bound for acceptance."""

    def __init__(self, labelled: Sequence[tuple[str, str]], accepted_share: float = 0.995):
        fitted: dict[str, list[str]] = {}
        held = []
        for i, (language, text) in enumerate(labelled):
            if language in fitted and i % 5 == 0:
                held.append((language, text))
            else:
                fitted.setdefault(language, []).append(text)
        self.models = CharModels(fitted) if any(c.isalpha() for _, t in labelled for c in t) else None
        self.bounds, self.sharpness = {}, 10.0
        if self.models and held:
            entropies, letters = self.models.entropies([t for _, t in held])
            truth = np.array([self.models.languages.index(x) for x, _ in held])
            own = entropies[np.arange(len(held)), truth]
            for k, language in enumerate(self.models.languages):
                if ((truth == k) & (letters > 0)).any():
                    self.bounds[language] = float(np.quantile(own[(truth == k) & (letters > 0)], accepted_share))
            losses = {s: -np.log(np.maximum(_softmax(-entropies * s)[np.arange(len(held)), truth], 1e-9)).mean()
                      for s in (1.0, 3.0, 10.0, 30.0)}
            self.sharpness = min(losses, key=losses.get)

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float, bool]]:
        """Language, confidence, and whether the text looks like that language at all."""
        if self.models is None:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        entropies, letters = self.models.entropies(texts)
        best = entropies.argmin(axis=1)
        scores = _softmax(-entropies * self.sharpness)
        out = []
        for i, k in enumerate(best):
            language = self.models.languages[k]
            out.append((language, float(scores[i, k]), bool(entropies[i, k] <= self.bounds.get(language, np.inf)))
                       if letters[i] else (UNKNOWN, 0.0, False))
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def labelled_sample(labelled: DataFrame, chars_per_language: int) -> list[tuple[str, str]]:
    """About `chars_per_language` characters of different whole texts for each
    language of `labelled` (lang, text), picked by a hash of the text, and at
    least one text."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    rank = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = usable.select("lang", F.xxhash64("text").alias("id"), rank.alias("rank"), F.length("text").alias("chars")).distinct()
    keep = F.lit(False)
    for lang, chars, lowest in sizes.groupBy("lang").agg(F.sum("chars"), F.min("rank")).collect():
        below = max(lowest + 1, min(1 << 30, (chars_per_language << 30) // chars))
        keep = keep | ((F.col("lang") == lang) & (rank < below))
    return sorted(map(tuple, usable.where(keep).distinct().collect()))


def identify_languages(docs: DataFrame, labelled: DataFrame, chars_per_language: int = 1_000_000) -> DataFrame:
    """`docs` (text, any other columns) with lang_pred, score and accepted.

    The models learn from about `chars_per_language` characters of each
    language in `labelled` (lang, text). A text without letters gets `und`,
    score 0, not accepted; so does every text when nothing is labelled. The
    three result columns replace columns of the same names."""
    identifier = LanguageIdentifier(labelled_sample(labelled, chars_per_language))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for run in letter_runs(batch["text"].to_pylist()) for p in identifier.predict(run)]
            languages, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], names=[*kept, "lang_pred", "score", "accepted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    return docs.select(*kept).mapInArrow(predict, f"{fields}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("lang", "text"))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
