"""Numpy work on whole batches of texts: words, hashes and shingles.

Arrow hands a task its texts as one byte buffer with offsets. Reading words
straight from that buffer costs a few passes per batch and no Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this many bytes, which keeps the
# working arrays small whatever the size of an Arrow batch. A longer text
# forms a run of its own.
RUN_BYTES = 1 << 20

_BYTE = 0x9E3779B97F4A7C15 | 1  # base of the byte polynomial, odd, hence invertible
_WORD = 0xC2B2AE3D27D4EB4F | 1  # base of the word polynomial
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, RUN_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if count <= 4 * RUN_BYTES:
            _POWERS[base] = have
    return have[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(texts: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a string column into runs: (first row, bytes, offsets of the
    rows within the bytes). A null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + run_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the offsets of each text's words.

    Words are runs of characters other than the ASCII blanks (space, tab,
    line breaks, vertical tab, form feed). A-Z count as a-z."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)  # a new text starts here
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(start), np.flatnonzero(stop) + 1
    powers = _powers(_BYTE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    shift = _powers(pow(_BYTE, -1, 1 << 64), len(data))
    return mix((sums[last] - sums[first]) * shift[first]), np.searchsorted(first, offsets)


def shingles(words: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of `width` words, and the offsets of each text's runs.

    A text with fewer words gives its whole word sequence as one hash, a text
    without words none. Repeats stay in."""
    counts = np.diff(ends)
    total = len(words)
    rolled = np.zeros(max(total - width + 1, 0), dtype=np.uint64)
    power = 1
    for j in range(width):
        rolled += words[j:j + len(rolled)] * np.uint64(power)
        power = power * _WORD % (1 << 64)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    keep = np.repeat(ends[:-1] - out_ends[:-1], sizes) + np.arange(out_ends[-1])
    short = np.flatnonzero((counts > 0) & (counts < width))
    out = np.zeros(len(keep), dtype=np.uint64)
    long = np.ones(len(keep), dtype=bool)
    long[out_ends[short]] = False
    out[long] = rolled[keep[long]]
    for r in short:
        value = int(counts[r])
        for w in words[ends[r]:ends[r + 1]].tolist():
            value = (value * _WORD + w + 1) % (1 << 64)
        out[out_ends[r]] = value
    return mix(out), out_ends


def distinct(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, with their offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    sizes = [len(p) for p in parts]
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
