"""Hashing all words of many texts at once.

Texts arrive as Arrow string arrays.  Their bytes are hashed with one
running polynomial, from which the hash of every word follows by
subtraction, so no word becomes a Python object.  Equal words have equal
64-bit hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time, and text bytes that callers should take at a time.
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 22

SPACES = b" \t\n\r\x0b\x0c"
_BASE = 0x9E3779B97F4A7C15

# Byte classes: 0 separates words, and a word holds bytes of one class.
PLAIN = np.ones(256, dtype=np.uint8)
PLAIN[list(SPACES)] = 0
# Letters, digits and non-ASCII bytes apart from punctuation.
PUNCTUATED = PLAIN.copy()
PUNCTUATED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base², … modulo 2**64, at least ``n`` of them."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text or one row."""
    for batch in batches:
        ends = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64).cumsum()
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def word_hashes(texts: pa.Array, fold_case: bool = False,
                classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin and end among them.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null
    text has none.  ``fold_case`` reads A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    hashes, first, _ = placed_words(data, offsets, fold_case, classes)
    return hashes, np.searchsorted(first, offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def placed_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                 classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, and the bytes at which each begins and ends."""
    values, inverse = _VALUES[fold_case], pow(_BASE, -1, 1 << 64)
    hashes, begins, ends, at = [np.zeros(0, dtype=np.uint64)], [offsets[:0]], [offsets[:0]], 0
    while at < len(data):
        end = _block_end(data, offsets, at, classes)
        block = data[at:end]
        kind = classes[block]
        inner = offsets[np.searchsorted(offsets, at + 1):np.searchsorted(offsets, end)] - at
        new = np.empty(len(block) + 1, dtype=bool)
        new[0] = new[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
        new[inner] = True
        edges = np.flatnonzero(new)
        real = kind[edges[:-1]] > 0
        first, last = edges[:-1][real], edges[1:][real]
        running = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * _powers(_BASE, len(block))[:len(block)], out=running[1:])
        hashes.append(mixed((running[last] - running[first]) * _powers(inverse, len(block))[first]))
        begins.append(first + at)
        ends.append(last + at)
        at = end
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)


def _block_end(data: np.ndarray, offsets: np.ndarray, at: int, classes: np.ndarray) -> int:
    """About ``BLOCK_BYTES`` after ``at``, at a text's end or a separator."""
    end = at + BLOCK_BYTES
    if end >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, end)])
    gaps = classes[data[end:text_end]] == 0
    return end + int(gaps.argmax()) if gaps.any() else text_end


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the run's first word."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    weights = _powers(_BASE, n + 1)[1:n + 1]
    total = hashes[:len(hashes) - n + 1] * weights[0]
    for i in range(1, n):
        total += hashes[i:len(hashes) - n + 1 + i] * weights[i]
    text = text_of_word(bounds)
    inside = np.flatnonzero(text[:len(total)] == text[n - 1:])
    return mixed(total[inside]), inside


def text_of_word(bounds: np.ndarray) -> np.ndarray:
    """For every word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
