"""Columns of text as flat byte arrays, cut into words and hashed without a Python object per word.

A word is a run of bytes other than the six ASCII spaces (0x20 and 0x09 to 0x0D),
which UTF-8 never uses inside another character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Text handled at once in a task; a longer single text is still taken whole.
CHUNK_BYTES = 1_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def release_memory() -> None:
    """Give freed memory back to the system, as idle workers would hold it beside the next stage's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; the column becomes binary, null empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.binary()), b"")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


def flat(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, and the offsets between them."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the offsets of each text's words among them."""
    inside = np.concatenate([~IS_SPACE[data], [False]])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[offsets] = inside[offsets]
    closes = inside[:-1] & ~inside[1:]
    closes[offsets[1:][offsets[1:] > 0] - 1] = inside[offsets[1:][offsets[1:] > 0] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def squeezed(values: np.ndarray) -> bytes:
    """An array's bytes in less room, for columns that move between tasks."""
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unsqueezed(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All arrays of a column of ``squeezed`` ones end to end, and the length of each."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(expand(c), kind) for c in column.to_pylist()]
    return np.concatenate([*parts, np.zeros(0, kind)]), np.array([len(x) for x in parts], np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    hashes = mix((ends - starts).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live, at = np.arange(len(starts)), starts
    while len(live):
        left = ends[live] - at
        hashes[live] = mix(hashes[live] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at = live[more], at[more] + 8
    return hashes


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words of each text, and the offsets of each text's shingles.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(bounds[:-1] - offsets[:-1], shingles) + np.arange(offsets[-1])
    last = np.minimum(first + size, np.repeat(bounds[1:], shingles))
    hashes = np.full(len(first), 0x2545F4914F6CDD1D, np.uint64)
    for k in range(size):
        there = first + k < last
        if there.all():
            hashes = mix(hashes + words[first + k])
        else:
            hashes[there] = mix(hashes[there] + words[first[there] + k])
    return hashes, offsets


def ragged_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each slice of ``values`` between neighbouring offsets; zero for an empty one."""
    filled = np.diff(offsets) > 0
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    if filled.any():
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=values.dtype)
    return out
