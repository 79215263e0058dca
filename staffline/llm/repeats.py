"""Remove long strings that an earlier document has too, wherever they start."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.run_index import covered, repeated_windows
from staffline.llm.spread import map_groups
from staffline.llm.texts import CHUNK_BYTES, flat, mix, ragged_sum, release_memory, slice_hashes, squeezed, text_chunks, unsqueezed

LENGTH = 50
#: Bytes of the seed that each string of ``LENGTH`` is filed under.
SEED = 20
#: Strings that one fragment starts at most.
MOST_STARTS = 256
#: Text whose entries a task sends at once: one row for each part, so that rows stay few and large however many parts there are.
SENT_BYTES = 32 * CHUNK_BYTES


def _joined(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    n = max(0, min(len(a), len(b) - step))
    out = a[:n] * np.uint64(0xBF58476D1CE4E5B9) + b[step : step + n]
    return out ^ (out >> np.uint64(31))


def seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """File every string of ``LENGTH`` bytes under one of the seeds in it.

    The seed is the one with the smallest hash, so equal strings have equal seeds, and
    neighbouring strings mostly share theirs. Returns the first string's start, the
    number of strings and the seed's hash for each stretch that shares a seed.
    """
    one = mix(data.astype(np.uint64) + np.uint64(1))
    two = _joined(one, one, 1)
    four = _joined(two, two, 2)
    eight = _joined(four, four, 4)
    del one, two
    sixteen = _joined(eight, eight, 8)
    del eight
    hashes = mix(_joined(sixteen, four, 16))
    del four, sixteen
    low = np.uint64(0xFFFFFF)
    least = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    width, span = 1, LENGTH - SEED + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    starts = np.arange(len(least))
    starts = starts[starts + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[: len(starts)]]
    place = starts + ((least[starts].astype(np.int64) - starts) & 0xFFFFFF)
    chosen = hashes[place]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(starts) > 1)]) if len(starts) else np.zeros(0, bool)
    new[np.searchsorted(starts, offsets[:-1][(offsets[:-1] < (starts[-1] + 1 if len(starts) else 0))])] = True
    run = np.flatnonzero(new)
    within = np.arange(len(starts)) - np.repeat(run, np.diff(np.append(run, len(starts))))
    run = np.flatnonzero(within % MOST_STARTS == 0)
    return starts[run], np.diff(np.append(run, len(starts))), chosen[run]


def _parts(hashes: np.ndarray, bits: int) -> list[int]:
    """Where each part begins in sorted hashes, parts being their leading ``bits``."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]


#: What tells a stretch of strings that share a seed, besides the seed's hash.
_ENTRY = {"docs": "<i8", "starts": "<i4", "counts": "<i2"}


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Seed hashes, documents, starts, counts and row numbers of the stretches in ``SENT_BYTES`` of text at a time, chunk by chunk."""
    held, rows, size = [], 0, 0
    for batch in text_chunks(batches, size=2 * CHUNK_BYTES):
        data, offsets = flat(batch.column("text").to_pylist())
        starts, counts, hashes = seeds(data, offsets)
        text = np.searchsorted(offsets, starts, "right") - 1
        ids, local = batch.column("doc_id").to_numpy()[text], (starts - offsets[text]).astype(np.int32)
        held.append((hashes, ids, local, counts.astype(np.int16), (text + rows).astype(np.int32)))
        rows, size = rows + batch.num_rows, size + len(data)
        if size >= SENT_BYTES:
            yield held
            held, rows, size = [], 0, 0
    if held:
        yield held


def _repeated_seeds(docs: DataFrame, bits: int) -> DataFrame:
    """Stretches ``(doc_id, stretch)`` whose seed more than one document has.

    A stretch is one integer: 22 leading bits of the seed's hash, its number of strings
    in 10 bits, and its start. A chunk of documents knows the seeds that several of its
    own share: it tells the part that counts such a seed of one of them only, so a
    passage that very many documents have sends one entry for each chunk.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for held in _gathered(batches):
            hashes, ids, starts, counts, text = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(hashes, kind="stable")
            hashes, ids, starts, counts, text = hashes[order], ids[order], starts[order], counts[order], text[order]
            group = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
            size = np.diff(np.append(group, len(hashes)))
            several = np.maximum.reduceat(text, group) > np.minimum.reduceat(text, group) if len(group) else np.zeros(0, bool)
            shared, first = np.repeat(several, size), np.zeros(len(hashes), bool)
            first[group] = True
            values = (hashes, ids, starts, counts)
            rows = []
            for settled, known, some in ((False, False, ~shared), (False, True, shared & first), (True, False, shared)):
                cut = [v[some] for v in values]
                edges = [0, len(cut[0])] if settled else _parts(cut[0], bits)
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        steps = squeezed(np.diff(cut[0][a:b], prepend=np.uint64(0)))
                        others = (squeezed(v[a:b].astype(t)) for v, t in zip(cut[1:], _ENTRY.values()))
                        rows.append((turn % (1 << bits) if settled else k, settled, known, steps, *others))
            turn += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "settled", "known", "steps", *_ENTRY])

    def match_part(table: pa.Table) -> pa.Table:
        steps, sizes = unsqueezed(table["steps"], "<u8")
        hashes = np.cumsum(steps, dtype=np.uint64)
        begins = np.cumsum(sizes) - sizes
        hashes -= np.repeat(hashes[begins] - steps[begins], sizes)
        docs_, starts, counts = (unsqueezed(table[c], t)[0] for c, t in _ENTRY.items())
        settled, known = (np.repeat(table[c].to_numpy(), sizes) for c in ("settled", "known"))
        order = np.flatnonzero(~settled)
        order = order[np.argsort(hashes[order], kind="stable")]
        keep = settled.copy()
        if len(order):
            group = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
            several = np.maximum.reduceat(docs_[order], group) > np.minimum.reduceat(docs_[order], group)
            several |= np.maximum.reduceat(known[order], group)
            keep[order] = np.repeat(several, np.diff(np.append(group, len(order)))) & ~known[order]
        stretch = (hashes[keep] >> np.uint64(42) << np.uint64(42)).view(np.int64) | (counts[keep].astype(np.int64) << 32) | starts[keep]
        return pa.table({"doc_id": docs_[keep], "stretch": stretch})

    def match(table: pa.Table) -> pa.Table:
        part = table["part"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])).tolist()
        return pa.concat_tables([match_part(table.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])])

    sent = docs.mapInArrow(send, "part long, settled boolean, known boolean, steps binary, docs binary, starts binary, counts binary")
    return map_groups(sent, "part", match, "doc_id long, stretch long", rows=1)


def _spans(found: DataFrame, bits: int) -> DataFrame:
    """Spans ``(doc_id, span)`` that strings of smaller documents cover, from texts with their repeated seeds.

    Fragments of text go to the part of their seed, where an index tells the smallest
    document of each string. Of equal fragments in a chunk only those of the smallest
    document go; the others are covered whole. A span is one integer, its start and length.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in text_chunks(batches, size=SENT_BYTES):
            batch = batch.filter(pc.is_valid(batch.column("found")))
            data, offsets = flat(batch.column("text").to_pylist())
            lists = batch.column("found")
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            stretch = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            begin = np.minimum(offsets[text] + (stretch & 0xFFFFFFFF), offsets[text + 1])
            end = np.minimum(begin + ((stretch >> 32) & 0x3FF) + LENGTH - 1, offsets[text + 1])
            part = (stretch.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
            ids, local = batch.column("doc_id").to_numpy()[text], begin - offsets[text]
            same = slice_hashes(data, begin, end)
            order = np.lexsort((ids, same))
            group = np.flatnonzero(np.concatenate([[True], same[order][1:] != same[order][:-1]])[: len(order)])
            later = np.zeros(len(ids), bool)
            later[order] = ids[order] > np.repeat(ids[order][group], np.diff(np.append(group, len(order))))
            rows = []
            if later.any():
                rows.append((turn % (1 << bits), None, squeezed(ids[later]), squeezed(local[later].astype("<i4")), squeezed((end - begin)[later].astype("<i4"))))
            sent = np.flatnonzero(~later)
            sent = sent[np.argsort(part[sent], kind="stable")]
            edges, raw = np.searchsorted(part[sent], np.arange((1 << bits) + 1)), data.tobytes()
            for k in np.flatnonzero(np.diff(edges)).tolist():
                i = sent[edges[k] : edges[k + 1]]
                fragments = np.frombuffer(b"".join([raw[x:y] for x, y in zip(begin[i].tolist(), end[i].tolist())]), np.uint8)
                rows.append((k, squeezed(fragments), squeezed(ids[i]), squeezed(local[i].astype("<i4")), squeezed((end - begin)[i].astype("<i4"))))
            turn += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "text", *_FRAGMENT])

    def read(table: pa.Table) -> list[np.ndarray]:
        return [unsqueezed(table[c], t)[0] for c, t in _FRAGMENT.items()]

    def match(table: pa.Table) -> pa.Table:
        out = [read(table.filter(pc.is_null(table["text"])))]
        rest = table.filter(pc.is_valid(table["text"]))
        part = rest["part"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            release_memory()
            out.append(_earlier(unsqueezed(rest["text"].slice(a, b - a), "u1")[0], *read(rest.slice(a, b - a))))
        docs_, starts, sizes = (np.concatenate(c).astype(np.int64) for c in zip(*out))
        return pa.table({"doc_id": docs_, "span": (starts << 32) | sizes})

    sent = found.mapInArrow(send, "part long, text binary, docs binary, starts binary, sizes binary")
    return map_groups(sent, "part", match, "doc_id long, span long", rows=1)


_FRAGMENT = {"docs": "<i8", "starts": "<i4", "sizes": "<i4"}


def _earlier(data: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents, starts and sizes of the spans of fragments that strings of smaller documents cover.

    Equal fragments are indexed once, for the smallest document; those of others are covered whole.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    begins = ends - sizes
    same = slice_hashes(data, begins, ends)
    order = np.lexsort((ids, same))
    new = np.concatenate([[True], same[order][1:] != same[order][:-1]])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    distinct = order[new]
    flags = repeated_windows(data, begins[distinct], ends[distinct], ids[distinct], LENGTH)
    offsets = np.concatenate([[0], np.cumsum(sizes[distinct], dtype=np.int64)])
    fragment, start, end = covered(flags, offsets, LENGTH)
    spans = np.concatenate([[0], np.cumsum(np.bincount(fragment, minlength=len(distinct)))])
    first = np.flatnonzero(ids == ids[distinct][kind])
    n = np.diff(spans)[kind[first]]
    who = np.repeat(first, n)
    which = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n) + spans[kind[who]]
    later = np.flatnonzero(ids > ids[distinct][kind])
    return (
        np.concatenate([ids[who], ids[later]]),
        np.concatenate([starts[who] + start[which], starts[later]]),
        np.concatenate([end[which] - start[which], sizes[later]]),
    )


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``repeats``: the spans of each text's bytes that strings of ``LENGTH`` bytes of smaller ``doc_id`` cover.

    Every string of every text is filed under a seed. Seeds that only one document has
    can't repeat. The texts around the others meet in one part for each seed, so all
    copies of a string do, and an index finds the smallest document that has it.

    Spans may overlap. Null and short texts have none. Rows with a null ``doc_id`` have
    none and count for no others; rows with the same ``doc_id`` must have the same text
    and don't count for each other.
    """
    bits = max(4, (docs.count() // 1000).bit_length())
    texts = docs.repartition("doc_id")
    found = _repeated_seeds(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), bits)
    found = found.groupBy("doc_id").agg(F.collect_list("stretch").alias("found"))
    spans = _spans(texts.join(found, "doc_id", "left"), min(bits + 3, 22))
    spans = spans.groupBy("doc_id").agg(F.collect_list("span").alias("repeats"))
    return texts.join(spans, "doc_id", "left")


def _removed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, their offsets, and which bytes go."""
    data, offsets = flat(batch.column("text").to_pylist())
    lists = batch.column("repeats")
    spans = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    start, end = spans >> 32, (spans >> 32) + (spans & 0xFFFFFFFF)
    n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(batch.num_rows), n)
    depth = np.bincount(offsets[text] + start, minlength=len(data) + 1) - np.bincount(offsets[text] + end, minlength=len(data) + 1)
    return data, offsets, np.cumsum(depth)[:-1] > 0


def repeats_report(docs: DataFrame) -> DataFrame:
    """How much of each text repeats: ``doc_id, n_bytes, n_removed, n_spans`` and the SHA-256 of the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, offsets, gone = _removed(batch)
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            starts = offsets[:-1][np.diff(offsets) > 0]
            opens[starts] = gone[starts]
            removed = ragged_sum(gone.astype(np.int64), offsets)
            kept, cuts = data[~gone].tobytes(), (offsets - np.concatenate([[0], np.cumsum(removed)])).tolist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": ragged_sum(opens.astype(np.int64), offsets),
                "kept_sha256": [sha256(kept[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])],
            })

    marked = with_repeats(docs.select("doc_id", "text"))
    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated spans cut out; a character goes when all its bytes do.

    Documents of which nothing is left stay, with an empty text; a null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, offsets, gone = _removed(batch)
            chars = np.flatnonzero((data & 0xC0) != 0x80)
            if len(chars):
                gone = np.repeat(np.logical_and.reduceat(gone, chars), np.diff(np.append(chars, len(data))))
            cuts = (offsets - np.concatenate([[0], np.cumsum(ragged_sum(gone.astype(np.int64), offsets))])).tolist()
            kept = data[~gone].tobytes()
            texts = pa.array([kept[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
            texts = pc.if_else(batch.column("_null"), pa.scalar(None, pa.string()), texts)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": texts, "rest": batch.column("rest")})

    # the other columns travel in one, so that none of them can be taken for one of the search
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("rest"))
    cut = with_repeats(rows).withColumn("_null", F.col("text").isNull()).mapInArrow(run, rows.schema)
    return cut.select([F.col("rest").getField(c).alias(c) if c in others else c for c in docs.columns])
