"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components
from staffline.llm.spread import map_groups, stored
from staffline.llm.texts import LOWER, flat, ragged_sum, text_chunks, word_bounds
from staffline.session import materialize

#: Children of a node of the index.
FAN_OUT = 8
#: Pairs of a fingerprint and a node held at once.
FRONTIER = 4_000_000
#: Fingerprints that one comparison takes; larger groups are cut into pairs of parts.
PART = 16_384


def fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """A 64-bit SimHash of each text's lower-cased word shingles; 0 for a text without words."""
    data, offsets = flat([b" ".join(t.translate(LOWER).split()) for t in texts])
    starts, ends, bounds = word_bounds(data, offsets)
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    cuts = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(bounds[:-1] - cuts[:-1], shingles) + np.arange(cuts[-1])
    last = np.minimum(first + shingle_words, np.repeat(bounds[1:], shingles)) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())), "<u8", len(first))
    out, step = np.zeros(len(texts), np.uint64), 1 << 16
    votes = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[at : at + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += ragged_sum(bits.astype(np.int32), np.clip(cuts - at, 0, len(bits)))
    ones = 2 * votes > shingles[:, None]
    out[:] = np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            prints = fingerprints(batch.column("text").to_pylist(), shingle_words)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": prints.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _index(x: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from items to one root for each group: (first child, children, last item, shared mask, shared bits)."""
    n = len(x)
    ones = np.full(n, 2**64 - 1, np.uint64)
    levels = [(np.arange(n), np.ones(n, np.int64), np.arange(n), ones, x)]
    while True:
        _, _, last, mask, bits = levels[-1]
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(opens, np.arange(len(group)), 0))
        starts = np.flatnonzero(place % FAN_OUT == 0)
        every, some = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
        shared = np.bitwise_and.reduceat(mask, starts) & ~(every ^ some)
        children = np.diff(np.append(starts, len(group)))
        levels.append((starts, children, last[starts + children - 1], shared, every & shared))
        group = group[starts]
        if (group[1:] != group[:-1]).all():
            return levels


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the sets that hold ``a`` and ``b`` together, under the smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def link_within(x: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is tied to by links inside its group.

    The fingerprints of a group are sorted by Gray rank, so neighbours share most
    bits. Nodes hold the bits that all below them share. A search goes from the roots
    down, adds only the differences in bits that a node's parent doesn't hold yet, and
    leaves a node with all below it once the sum exceeds ``distance``.
    """
    order = np.lexsort((gray_rank(x), group))
    x, group = x[order], group[order]
    levels = _index(x, group)
    root = np.arange(len(x))
    top = np.searchsorted(levels[-1][2], np.arange(len(x)))
    sizes = np.diff(np.concatenate([[-1], levels[-1][2]]))[top]
    work = np.cumsum(sizes)
    start = 0
    while start < len(x):
        stop = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + FRONTIER, "right")))
        item, node = np.arange(start, stop), top[start:stop]
        apart = np.bitwise_count((x[item] ^ levels[-1][4][node]) & levels[-1][3][node]).astype(np.int64)
        for depth in range(len(levels) - 1, 0, -1):
            first, children, _, shared, _ = levels[depth]
            below = levels[depth - 1]
            n = children[node]
            child = np.repeat(first[node] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            item, apart, above = np.repeat(item, n), np.repeat(apart, n), np.repeat(shared[node], n)
            apart = apart + np.bitwise_count((x[item] ^ below[4][child]) & below[3][child] & ~above)
            near = (apart <= distance) & (below[2][child] > item)
            item, node, apart = item[near], child[near], apart[near]
        _merge(root, item, node)
        start = stop
    out = np.empty(len(x), np.int64)
    out[order] = order[root]
    return out


def bit_blocks(n: int, distance: int) -> list[int]:
    """Masks such that any two values within ``distance`` bits agree on one of them.

    With distance + k blocks, two such values agree on k of them at least. More agreeing
    bits mean smaller groups but more masks; k grows with ``n`` to keep groups small.
    """
    k = 1
    while k < 4 and n >> (64 * k // (distance + k)) > PART // 2:
        k += 1
    edges = np.linspace(0, 64, distance + k + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, k)]
    assert len(masks) == comb(distance + k, k)
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits, directly or through others.

    Fingerprints that agree on one of the masks meet in a group, where links are found
    by ``link_within``. A group of more than ``PART`` is dealt into parts, and every two
    parts meet in a task of their own. A task returns one link for each fingerprint at most.
    """
    masks = bit_blocks(prints.count(), distance)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)]))
    keyed = prints.select("fingerprint", tables.alias("_t")).select("fingerprint", F.xxhash64("_t.i", "_t.bits").alias("_key"))
    large = keyed.groupBy("_key").count().where(F.col("count") > PART).select("_key", F.ceil(F.col("count") / PART).cast("int").alias("_parts"))
    dealt = keyed.join(large, "_key", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")).cast("int")
    dealt = dealt.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pair = F.xxhash64("_key", F.least("_own", "_other"), F.greatest("_own", "_other"))

    def run(table: pa.Table) -> pa.Table:
        x, group = table["fingerprint"].to_numpy(), table["_pair"].to_numpy()
        to = link_within(x.view(np.uint64), group, distance)
        linked = to != np.arange(len(x))
        return pa.table({"a": x[linked], "b": x[to[linked]]})

    return map_groups(dealt.select("fingerprint", pair.alias("_pair")), "_pair", run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints that differ in ``distance`` bits or fewer are linked, and a component
    holds all documents that links connect; its id is the smallest ``doc_id`` in it.
    Documents with equal fingerprints count once in the search. A null text reads as
    empty; texts without words share fingerprint 0. Null ids are returned and never name
    a component with other ids; repeated rows are returned each; no rows give none.
    """
    marked = materialize(with_fingerprint(docs, shingle_words))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_least")))
    tied = components(link_fingerprints(prints.select("fingerprint"), distance))
    placed = prints.join(tied.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.join(placed.groupBy("root").agg(F.min("_least").alias("component_id")), "root").select("fingerprint", "component_id")
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: the one with the smallest id of each component stays.

    Of rows with the same id one stays, and a row without an id only where no other has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct("*").alias("whole")), "rows")
    place = F.struct(F.col("whole.doc_id").isNull().alias("unnamed"), F.col("whole.doc_id").alias("doc_id"), "row_number")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "whole.text"), shingle_words, distance)
    return rows.join(groups.where("doc_id <> component_id").select("doc_id.row_number"), "row_number", "left_anti").select("whole.*")
