"""Vectorized word hashing for Arrow batches of text.

A word is a maximal run of characters other than space and the ASCII control
characters 9 to 13. In UTF-8 those separators are single bytes that never
occur inside another character, so words are found on the raw bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
PIECE_BYTES = 1 << 22

_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if size > len(_powers.get("up", ())):
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(1 << (size - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def give_back() -> None:
    """Return unused memory to the system: Arrow's, and what numpy and Python
    have freed. The C library of Linux keeps the latter once blocks were large."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable) -> Callable:
    """A function for ``mapInArrow`` that gives unused memory back after every
    batch. Python workers live on between stages, and would otherwise keep it.
    Batches of long texts are passed on in pieces of about PIECE_BYTES, so that
    what a task makes of them stays small too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = max(1, len(batch) * PIECE_BYTES // max(batch.nbytes, 1))
                for first in range(0, len(batch), rows):
                    yield batch.slice(first, rows)
                del batch
                give_back()
        yield from task(read())
        give_back()
    return run


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES, most_rows: int = 1 << 30) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole documents of about ``limit``
    bytes and at most ``most_rows`` rows: (index of the first document, its bytes, document offsets). A NULL
    text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end)."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a run of documents: byte ranges, hashes, and for document i the
    word positions ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = np.empty(len(data) + 1, bool)
    solid[:-1] = (data != 32) & ((data < 9) | (data > 13))
    solid[-1] = False
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[1:-1]
    begins[cuts] = solid[cuts]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = solid[:-1] & ~solid[1:]
    inner = cuts[cuts > 0]
    stops[inner] |= solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, documents ignored."""
    count = max(len(hashes) - size + 1, 0)
    value = hashes[:count].copy()
    for step in range(1, size):
        value = value * _FOLD + hashes[step:count + step]
    return mix(value)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each document, its sorted distinct word windows. A document with
    fewer words has its whole sequence as one window; one without words, none."""
    windows = window_hashes(words.hashes, size)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first >= size:
            found = np.sort(windows[first:last - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif last > first:
            yield window_hashes(words.hashes[first:last], last - first) + np.uint64(last - first)
        else:
            yield np.empty(0, np.uint64)
