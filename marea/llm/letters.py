"""Letters of whole batches of texts as numbers, and hashes of letter sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from marea.llm.textbatch import mix

PAD = 4
RUN_CHARS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def symbols_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts in a row, with 0 for everything
    but letters and PAD zeros before each text, and where each text starts."""
    lowered = ["\0" * PAD + (t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])])
    return np.where(_letters()[points], points, 0).astype(np.uint64), starts


def gram_hashes(symbols: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the `order` symbols that end at each of `ends`."""
    value = np.full(len(ends), order, dtype=np.uint64)
    for k in range(order):
        value = value * _BASE + symbols[ends - k] + np.uint64(1)
    return mix(value)


@cache
def _word_characters() -> np.ndarray:
    """Which code points are letters or digits."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), dtype=bool, count=0x110000)


def plain_words(texts: Sequence[str | None]) -> list[str]:
    """Each text as lower-case words of letters and digits with single spaces."""
    lowered = [(t or "").lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = _word_characters()[points]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    ends = np.cumsum(keep)[np.cumsum([len(t) for t in lowered]) - 1].tolist() if lowered else []
    words = np.where(inside, points, 32)[keep].astype(np.uint32).tobytes().decode("utf-32-le")
    return [words[a:b].rstrip() for a, b in zip([0, *ends], ends)]


def letter_runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Lists of texts of about RUN_CHARS characters in all, so that the working arrays stay small."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run
