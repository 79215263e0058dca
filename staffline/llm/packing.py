"""Pack documents into token sequences of equal length with best-fit decreasing and certified bounds."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.bpe import encoder
from staffline.llm.spread import map_groups
from staffline.llm.texts import CHUNK_BYTES, text_chunks
from staffline.session import materialize

#: Pieces that one task packs at once.
GROUP = 50_000
#: Text encoded at once: each distinct word in it is looked up once.
ENCODED_BYTES = 4 * CHUNK_BYTES
VOCABULARY = "byte_bpe_50k.json"


def pieces(docs: DataFrame, tokenizer: str, room: int = 1024, end: int = 2) -> DataFrame:
    """Each document's ids and ``end``, cut into pieces of ``room`` ids; only the first piece may be shorter.

    Returns ``(doc_id, piece, start, length, ids_crc32)``. A null text has only the end.
    """
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=ENCODED_BYTES):
            rows, found = [], encoder(tokenizer)(batch.column("text").cast(pa.string()).to_pylist())
            for row, ids in enumerate(found):
                ids += last
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % room + 1, n + 1, room)]
                rows += [(row, k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest(lengths: np.ndarray, room: int) -> int:
    """A number of sequences below which no packing can go, by dual feasible functions.

    For each threshold, lengths above room - threshold count as a whole sequence, those
    below the threshold as nothing, and the rest as they are. No sequence can hold more
    than ``room`` of what is so counted.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    number, total = np.cumsum(counts[::-1])[::-1], np.cumsum((counts * np.arange(room + 1))[::-1])[::-1]
    low = np.arange(room // 2 + 1)
    high = room - low + 1
    above, sums = np.append(number, 0)[high], np.append(total, 0)
    return int((above - (-(sums[low] - sums[high]) // room)).max())


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's sequence and offset, and the room left in each sequence.

    Open sequences are kept by the room they have left; a bit set says which amounts occur.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    some, left = 0, []
    order = np.argsort(-lengths, kind="stable")
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> length
        if fits:
            gap = length + (fits & -fits).bit_length() - 1
            chosen = waiting[gap].pop()
            if not waiting[gap]:
                some ^= 1 << gap
        else:
            gap, chosen = room, len(left)
            left.append(room)
        sequence[at], offset[at] = chosen, room - gap
        left[chosen] = gap = gap - length
        if gap:
            waiting[gap].append(chosen)
            some |= 1 << gap
    return sequence, offset, np.array(left, np.int64)


def pack(cut: DataFrame, room: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``room``.

    Pieces are dealt into groups, and each group is packed by ``best_fit``. A group that
    needs no more than its ``fewest`` sequences is certified and stays. Others keep their
    full sequences and give up the documents of the rest, which all such groups exchange
    and pack anew, until they fit in one group or no longer save a sequence. Repeated rows
    take room each; no rows give none.
    """

    def work(turn: int, final: bool):
        def run(table: pa.Table) -> pa.Table:
            group, lengths = table["_group"].to_numpy(), table["length"].to_numpy()
            ids, offsets, loose = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), np.zeros(len(group), bool)
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            for a, b in zip(cuts[:-1], cuts[1:]):
                sequence, offsets[a:b], left = best_fit(lengths[a:b], room)
                ids[a:b] = sequence + (turn << 56) + (int(group[a]) << 24)
                if not final and len(left) > fewest(lengths[a:b], room):
                    loose[a:b] = left[sequence] > 0
            return table.drop(["_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).append_column("_loose", pa.array(loose))

        return run

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    rest, done, turn, before = cut, None, 0, None
    while True:
        n = rest.count()
        groups = -(-n // GROUP)
        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(max(groups, 1))))
        final = groups <= 1 or (before is not None and n >= before)
        packed = materialize(map_groups(dealt, "_group", work(turn, final), f"{columns}, sequence_id long, offset long, _loose boolean", ("doc_id", "piece"), GROUP))
        settled = packed.where("NOT _loose").drop("_loose")
        done = settled if done is None else done.unionByName(settled)
        if final:
            return done
        rest, before, turn = packed.where("_loose").select(*cut.columns), n, turn + 1


def packed_documents(docs: DataFrame, tokenizer: str | None = None, room: int = 1024) -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence of at most ``room`` ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(materialize(pieces(docs, path, room)), room)
