"""Word and shingle hashes of whole text columns, computed with numpy inside Arrow batches.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
A-Z count as a-z. Its 64-bit hash depends only on those bytes, so every task
and every run gives the same value. Hashes stand for words and shingles in the
operators of this package: two different ones share a value with probability
of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes hashed in one go; keeps the working arrays inside the processor's cache.
_CHUNK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]
    values[_SPACE] = 0
    return values


_BYTES = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(_INVERSE, _CHUNK + 1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row starts in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts.astype(np.int64)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until it is none of the names taken, whatever their case."""
    taken = {c.lower() for c in taken}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row, so that arrays made from them stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def _cuts(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most _CHUNK bytes that end between words where possible."""
    at, end = int(starts[0]), int(starts[-1])
    while at < end:
        to = min(at + _CHUNK, end)
        if to < end:
            row = int(starts[np.searchsorted(starts, to, "right") - 1])
            if row > at:
                to = row
            else:
                spaces = np.flatnonzero(_SPACE[data[at:to]])
                if spaces.size:
                    to = at + int(spaces[-1]) + 1
        yield at, to
        at = to


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row where its words start (one entry more than rows)."""
    data, starts = text_buffer(column)
    hashes, firsts = [], []
    open_word, open_length = np.zeros(1, np.uint64), 0  # a word longer than a chunk goes on in the next one
    rows = starts[:-1]
    for at, to in _cuts(data, starts):
        part = data[at:to]
        inside = ~_SPACE[part]
        breaks = rows[np.searchsorted(rows, at) : np.searchsorted(rows, to)] - at
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        first[breaks] = inside[breaks]
        ends = breaks[breaks > 0] - 1
        last[ends] = inside[ends]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(part.size + 1, np.uint64)
        np.cumsum(_BYTES[part] * _UP[: part.size], out=sums[1:])
        value = (sums[end] - sums[begin]) * _DOWN[begin]
        if open_length and begin.size and begin[0] == 0 and not (breaks.size and breaks[0] == 0):
            value[:1] = value[:1] * np.uint64(pow(int(_BASE), open_length, 1 << 64)) + open_word
            begin = begin.copy()
            begin[0] = -open_length
            hashes[-1], firsts[-1] = hashes[-1][:-1], firsts[-1][:-1]
        open_length = 0
        if end.size and end[-1] == part.size:
            open_word, open_length = value[-1:].copy(), int(end[-1] - begin[-1])
        hashes.append(value)
        firsts.append(begin + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(firsts), starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if not words.size:
        return words
    width_here = min(width, words.size)
    count = words.size - width_here + 1
    total = np.full(count, width_here, np.uint64)
    for k in range(width_here):
        total = total * _BASE + words[k : k + count]
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingle hashes of one text in ascending order."""
    out = np.sort(shingle_hashes(words, width))
    return out[np.concatenate(([True], out[1:] != out[:-1]))] if out.size else out


def set_hash(found: np.ndarray) -> int:
    """A signed 64-bit hash of a shingle set."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
