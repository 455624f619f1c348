"""Word shingles of whole texts as sorted 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from creditspark.llm.words import word_codes

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
# First hash of each bin: the range of hashes is cut into equal parts.
EDGES = np.array([(k << 64) // BINS for k in range(BINS)], np.uint64)
# For each bin, the order in which it asks the others when it is empty, the same for every document.
LENDERS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
FACTORS = np.random.default_rng(12).integers(1, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _scatter(value: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64, so that equal parts of the range get equal shares."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text: the sorted distinct hashes of its runs of ``words`` words, capitals A-Z lowered.

    A shorter text counts as one run; a text without words has none.
    """
    doc, code, distinct = word_codes(pc.ascii_lower(texts))
    hashed = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[code] if len(code) else np.zeros(0, np.uint64)
    value = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
    for step in range(words):
        value = (value + hashed[step : step + len(value)]) * MIX
    value = _scatter(value)
    ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
    start = 0
    for end in ends.tolist():
        if end - start >= words:
            yield np.unique(value[start : end - words + 1])
        elif end > start:
            total = np.array([end - start], np.uint64)
            for step in range(start, end):
                total = (total + hashed[step]) * MIX
            yield _scatter(total)
        else:
            yield np.zeros(0, np.uint64)
        start = end


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of the bands of a signature: documents with a similarity of 0.8 share one with probability over 0.99999.

    The smallest hash of each bin is its value; an empty bin borrows from the first full one in its own fixed order.
    """
    first = np.searchsorted(hashes, EDGES)
    full = first < np.append(first[1:], len(hashes))
    value = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        value[empty] = value[LENDERS[empty, full[LENDERS[empty]].argmax(axis=1)]]
    key = (value.reshape(BANDS, ROWS) * FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return _scatter(key).view(np.int64)


def sketch(hashes: np.ndarray) -> bytes:
    """One byte for each bin: of its smallest hash, or 0 for an empty bin."""
    first = np.searchsorted(hashes, EDGES)
    full = first < np.append(first[1:], len(hashes))
    value = _scatter(hashes[np.minimum(first, len(hashes) - 1)] * MIX) % np.uint64(255) + np.uint64(1)
    return np.where(full, value, 0).astype(np.uint8).tobytes()


def sketch_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of every sketch in ``a`` with every one in ``b``: equal bins among those that either fills.

    A set with fewer hashes than bins has nearly every hash in a bin of its own, so small sets are compared almost exactly.
    """
    full_a, full_b = (a > 0).astype(np.float32), (b > 0).astype(np.float32)
    either = full_a.sum(axis=1)[:, None] + full_b.sum(axis=1)[None] - full_a @ full_b.T
    equal = np.count_nonzero(a[:, None] == b[None], axis=2)
    return (equal - BINS + either) / np.maximum(either, 1)


def similarity_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of a hundred of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)
