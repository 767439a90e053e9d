"""Word shingles of texts and their MinHash signatures, computed over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
N_HASHES = 256
_random = np.random.default_rng(20240229)
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SCALE = _random.integers(1, 1 << 32, N_HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, N_HASHES, dtype=np.uint32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct 5-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    of one to four words is one shingle; a text without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed += hashed[k : k + n] * _PLACE[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The 256 MinHash values (32 bits each) of a non-empty shingle set."""
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(N_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(folded), 4096):
        least = np.minimum(least, (folded[at : at + 4096, None] * _SCALE + _SHIFT).min(axis=0))
    least = (least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return least ^ (least >> np.uint32(13))


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
