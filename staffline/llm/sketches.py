"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the ``SIZE`` smallest distinct 48-bit hashes of the text's five-word
shingles, in base64. The sketch of two texts together is the smallest hashes of both
sketches, so parts can be fingerprinted alone and merged later. Sketches estimate
how alike two texts are, how much of one lies in the other, and how many distinct
shingles there are.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.spread import map_groups
from staffline.llm.texts import LOWER, flat, shingle_hashes, slice_hashes, text_chunks, word_bounds

SIZE = 128
SHINGLE_WORDS = 5
BITS = 48
_HASH = np.uint64((1 << BITS) - 1)


def smallest(owner: np.ndarray, hashes: np.ndarray, owners: int) -> list[np.ndarray]:
    """The ``SIZE`` smallest distinct hashes of each owner (below 2**16), ascending."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(BITS)) | hashes)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    cuts = np.searchsorted(keys, np.arange(owners + 1, dtype=np.uint64) << np.uint64(BITS))
    cuts[-1] = len(keys)
    return [keys[a : min(a + SIZE, b)] & _HASH for a, b in zip(cuts[:-1], cuts[1:])]


def encode(sketch: np.ndarray) -> str:
    return b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(sketch: str) -> np.ndarray:
    six = np.frombuffer(b64decode(sketch), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch_texts(texts: list[bytes]) -> list[str]:
    """The sketch of each text, with A-Z lower-cased; empty for a text without words."""
    data, offsets = flat([t.translate(LOWER) for t in texts])
    starts, ends, bounds = word_bounds(data, offsets)
    hashes, cuts = shingle_hashes(slice_hashes(data, starts, ends), bounds, SHINGLE_WORDS)
    out: list[str] = []
    for at in range(0, len(texts), 1 << 15):
        stop = min(at + (1 << 15), len(texts))
        owner = np.repeat(np.arange(stop - at), np.diff(cuts[at : stop + 1]))
        out += map(encode, smallest(owner, hashes[cuts[at] : cuts[stop]] & _HASH, stop - at))
    return out


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct shingles of either text that both have; 1 for two texts without any."""
    both = np.union1d(a, b)[:SIZE]
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both)) if len(both) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """The number of distinct shingles: exact below ``SIZE``, else from how dense the smallest hashes lie."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**BITS / float(a[-1] + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the first text's distinct shingles that the second has too; 1 if the first has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b) * distinct_shingles(np.union1d(a, b)[:SIZE])
    return min(1.0, shared / distinct_shingles(a))


def sketched(batches: Iterator[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Replace text columns of Arrow batches by sketches; ``columns`` maps each to the name of its sketch."""
    for batch in text_chunks(batches, next(iter(columns))):
        done = {c: batch.column(c) for c in batch.schema.names if c not in columns}
        for text, name in columns.items():
            done[name] = pa.array(sketch_texts([t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]), pa.string())
        yield pa.record_batch(done)


def with_likeness(batches: Iterator[pa.RecordBatch], pairs: dict[str, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Add the ``resemblance`` of two columns of sketches under each name in ``pairs``."""
    for batch in batches:
        for name, (a, b) in pairs.items():
            alike = [resemblance(decode(x), decode(y)) for x, y in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())]
            batch = batch.append_column(name, pa.array(alike, pa.float64()))
        yield batch


def with_sketches(df: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by sketches and add how alike ``pairs`` of sketches are.

    Null and wordless texts have the empty sketch. Rows are taken one by one, so
    repeated rows, ties and an empty table need no care.
    """
    pairs = pairs or {}
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in columns]
    schema = ", ".join([*kept, *(f"`{n}` string" for n in columns.values()), *(f"`{n}` double" for n in pairs)])
    return df.mapInArrow(lambda batches: with_likeness(sketched(batches, columns), pairs), schema)


def merge_sketches(parts: DataFrame, key: str, sketch: str = "fingerprint") -> DataFrame:
    """Return ``(key, sketch)``: the sketch of all parts of each value of the long column ``key`` together.

    Each batch merges its own parts first, so a key with very many parts sends only a
    few sketches to the task that completes it.
    """

    def merge(table: pa.Table) -> pa.Table:
        keys, owner = np.unique(table[key].to_numpy(), return_inverse=True)
        found = [decode(s) for s in table[sketch].to_pylist()]
        merged: list[str] = []
        owner, hashes = np.repeat(owner, [len(f) for f in found]), np.concatenate([*found, np.zeros(0, np.uint64)])
        for at in range(0, len(keys), 1 << 15):
            own = (owner >= at) & (owner < at + (1 << 15))
            merged += map(encode, smallest(owner[own] - at, hashes[own], min(len(keys) - at, 1 << 15)))
        return pa.table({key: keys, sketch: pa.array(merged, pa.string())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merge(pa.Table.from_batches([batch])).to_batches()

    schema = f"{key} long, {sketch} string"
    return map_groups(parts.where(F.col(key).isNotNull()).select(key, sketch).mapInArrow(partial, schema), key, merge, schema)
