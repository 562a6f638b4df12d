"""Texts as arrays of code points, so that whole batches are scanned with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACES = (9, 10, 11, 12, 13, 32)


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Consecutive rows with about ``limit`` bytes of text, and their texts; a longer text stands alone.

    Only one slice at a time is held as Python strings, which keeps a worker's memory low.
    """
    texts = batch.column(column)
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + n > limit:
            yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
            start, size = i, 0
        size += n
    if start < len(texts):
        yield batch.slice(start), texts.slice(start).to_pylist()


def join(texts: list[str | None]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined text, its code points, and where each text starts (one more at the end).

    A null text counts as empty.
    """
    texts = [t or "" for t in texts]
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return joined, points, starts


def words(points: np.ndarray, starts: np.ndarray,
          separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end position of every word, and the number of the first word of each text.

    ``separator`` marks the positions that belong to no word. A word ends with its text.
    """
    inside = np.zeros(len(points) + 2, bool)
    np.logical_not(separator, out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cut = starts[1:-1]
    cut = cut[(cut > 0) & (cut < len(points))]
    both = inside[cut] & inside[cut + 1]
    opens[cut[both]] = True
    closes[cut[both]] = True
    first, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return first, end, np.searchsorted(first, starts)


def white(points: np.ndarray) -> np.ndarray:
    """True at spaces and at tab, line feed, vertical tab, form feed and carriage return."""
    return (points == 32) | ((points >= 9) & (points <= 13))


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """The code points with A-Z in lower case."""
    return points + np.where((points >= 65) & (points <= 90), np.uint32(32), np.uint32(0))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(points: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand."""
    if not len(first):
        return np.zeros(0, np.uint64)
    sizes = end - first
    powers = np.ones(int(sizes.max()) + 1, np.uint64)
    powers[1:] = np.uint64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(points), dtype=np.int64)
    own = np.repeat(first, sizes)
    at = np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + place[: len(own)]
    letters = mix(points[at].astype(np.uint64) + np.uint64(1)) * powers[at - own]
    runs = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return mix(np.add.reduceat(letters, runs) + sizes.astype(np.uint64))
