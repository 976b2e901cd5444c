"""Texts of an Arrow column as one flat byte array, for vectorised scans inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Most bytes of text that a scan handles at once; one longer text is handled alone.
BLOCK_BYTES = 1 << 18

_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes end to end, and the n + 1 offsets of the texts; null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``most`` bytes of text: first row, row after the last, bytes and offsets."""
    data, offsets = flat_texts(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Remembered(dict):
    """What was found for each key, up to twice ``most`` keys; those asked for since longest go first."""

    most = 300_000

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        self[key] = found
        return found

    def find(self, key):
        raise NotImplementedError

    def make_room(self) -> None:
        """To be called between texts."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits spread evenly."""
    x = x ^ (x >> _HALF)
    x = x * _MIX
    return x ^ (x >> _HALF)


def byte_values(seed: int) -> np.ndarray:
    """256 odd 64-bit values, one for each byte, for polynomial hashes."""
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def joined_runs(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-open ranges merged where they touch or overlap, in ascending order."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return starts[first], reach[np.concatenate((first[1:], [len(starts)])) - 1]


class SpanHashes:
    """64-bit hashes of any spans of a sequence: equal spans have equal hashes wherever they stand."""

    BASE = 0x9E3779B97F4A7C15
    _powers = _inverse = np.zeros(0, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if n >= len(SpanHashes._powers):
            size = max(n + 1, BLOCK_BYTES + (BLOCK_BYTES >> 2))
            SpanHashes._powers = powers(self.BASE, size)
            SpanHashes._inverse = powers(pow(self.BASE, -1, 1 << 64), size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._powers[:n], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self._inverse[starts])


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the place of its least one, the leftmost of equals.

    Only the high bits decide, so the choice depends on what a window holds, not on where it stands.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << (2 * BLOCK_BYTES - 1).bit_length()) - 1)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = sliding_least((hashes & ~low) | (places & low), width) & low
    starts = places[: len(least)]
    return (starts + ((least - starts) & low)).astype(np.int64)
