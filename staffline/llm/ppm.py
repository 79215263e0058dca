"""Score texts by prediction by partial matching: a trie of byte contexts with escapes and symbol exclusion."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.spread import map_groups, stored
from staffline.llm.texts import LOWER, flat, mix, ragged_sum, release_memory, slice_hashes, squeezed, text_chunks, unsqueezed, word_bounds

#: Bytes of context.
DEPTH = 6
#: Contexts with more than this share of what parcels ask for are counted for all parts,
#: and the longer ones below them dealt out, so that no part gets much more than others.
SHARE = 2.0**-11
#: A part builds its trie in so many pieces, one after another, to hold less at once.
PIECES = 4
#: Text of a parcel: long enough that its documents share most of their words and contexts.
PARCEL_BYTES = 32_000_000
#: Text of a parcel that is worked on at once.
PIECE_BYTES = 4_000_000
#: Codes that parcels ask of a part, about.
PART_CODES = 2_000_000
#: Stands for the end of a text among word hashes.
END = np.uint64(0x5851F42D4C957F2D)


def streams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What the model reads: lower-cased words with one space between, then a line feed.

    ``DEPTH`` line feeds before each text keep its contexts apart from the text before.
    """
    return flat([b"\n" * DEPTH + b" ".join(t.translate(LOWER).split()) + b"\n" for t in texts])


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict behind its context, as one integer, and the offsets of each text's."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    codes = np.ndarray(max(0, len(data) - DEPTH), ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))
    own = np.ones(len(data), bool)
    own[(offsets[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return codes[own[DEPTH:]], offsets - DEPTH * np.arange(len(offsets))


@dataclass(frozen=True)
class Level:
    """Contexts of one length, and the bytes seen after them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    escapes: np.ndarray
    shorter: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _ending(codes: np.ndarray, length: int) -> np.ndarray:
    """The codes with only the last ``length`` bytes of their contexts."""
    return codes & np.uint64((1 << 8 * (length + 1)) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct))


@dataclass(frozen=True)
class Common:
    """Contexts of one length that many codes end in, and how often the training texts have each byte after them."""

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def build_levels(codes: np.ndarray, counts: np.ndarray, common: list[Common] | None = None) -> list[Level]:
    """The trie of the counted ``codes``, one level for each context length from none up to ``DEPTH``.

    ``codes`` are all that end in the same contexts, but for the contexts in ``common``,
    whose counts are taken from there.

    ``escapes`` weighs the bytes that a context doesn't list: one for each byte seen
    once, and a half for what was never seen. ``shorter`` holds how often the listed
    bytes follow the context without its first byte: what symbol exclusion takes off
    after an escape.
    """
    counted = [_summed(codes, counts)]
    for length in range(DEPTH - 1, -1, -1):
        counted.append(_summed(_ending(counted[-1][0], length), counted[-1][1]))
    levels: list[Level] = []
    for length, (keys, n) in enumerate(reversed(counted)):
        if common:
            own = ~_find(common[length].contexts, keys >> np.uint64(8))[1]
            keys, n = np.concatenate([keys[own], common[length].grams]), np.concatenate([n[own], common[length].counts])
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
        contexts, starts = np.unique(keys >> np.uint64(8), return_index=True)
        offsets = np.append(starts, len(keys))
        symbols = np.diff(offsets)
        totals, once = ragged_sum(n, offsets), ragged_sum((n < 2).astype(float), offsets)
        below = levels[-1].counts[_find(levels[-1].grams, _ending(keys, length - 1))[0]] if length and len(keys) else np.zeros(len(keys))
        escapes = np.where(symbols < 256, once + 0.5, 0)
        levels.append(Level(keys, n, contexts, totals, symbols, escapes, ragged_sum(below, offsets)))
    return levels


def log_likelihood(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """The natural logarithm of each byte's probability after its context.

    The longest known context predicts first. For a byte that it doesn't list it pays
    an escape, and the next shorter context then predicts without the bytes already
    excluded. What no context knows is equally likely. The probabilities of all 256
    bytes add up to one.
    """
    out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    gone, excluded = np.zeros(len(codes)), np.zeros(len(codes))
    for length in range(len(levels) - 1, -1, -1):
        level = levels[length]
        wanted = codes & np.uint64((1 << 8 * (length + 1)) - 1)
        context, known = _find(level.contexts, wanted >> np.uint64(8))
        live = np.flatnonzero(open_ & known)
        at = context[live]
        total, new = level.totals[at] - gone[live], level.symbols[at] - excluded[live]
        escape = level.escapes[at]
        gram, hit = _find(level.grams, wanted[live])
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.log(np.where(hit, level.counts[gram] if len(level.grams) else 0, escape)) - np.log(total + escape)
        out[live] += np.where(new > 0, step, 0)
        open_[live[hit]] = False
        gone[live], excluded[live] = level.shorter[at], level.symbols[at]
    out[open_] -= np.log(256 - excluded[open_])
    return out


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, ends of texts included, and how many each text has."""
    starts, ends, bounds = word_bounds(data, offsets)
    return np.insert(slice_hashes(data, starts, ends), bounds[1:], END), np.diff(bounds) + 1


def _new(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted keys differ from the one before."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]


def _code_uses(codes: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and how often each is ``learnt``. That mark is sorted along as a code's last bit."""
    marked = np.sort(codes << np.uint64(1) | learnt.astype(np.uint64))
    starts = np.flatnonzero(_new(marked >> np.uint64(1)))
    uses = np.add.reduceat((marked & np.uint64(1)).astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
    return marked[starts] >> np.uint64(1), uses


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of several such arrays, and the sums of their uses."""
    keys = np.sort(np.concatenate([k for k, _ in counted]))
    keys = keys[_new(keys)]
    uses = np.zeros(len(keys), np.int64)
    for own, n in counted:
        uses[np.searchsorted(keys, own)] += n
    return keys, uses


def _parcels(docs: DataFrame) -> DataFrame:
    """Chunks of documents, with their distinct words and codes and how often the training texts among them use each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcel = TaskContext.get().partitionId() << 32
        for batch in text_chunks(batches, size=PARCEL_BYTES):
            texts, lengths, codes, words = [], [], [], []
            for piece in text_chunks(iter([batch]), size=PIECE_BYTES):
                data, offsets = streams(piece.column("text").to_pylist())
                learnt = ~piece.column("held_out").to_numpy(zero_copy_only=False)
                own, cuts = grams(data, offsets)
                codes.append(_code_uses(own, np.repeat(learnt, np.diff(cuts))))
                own, tokens = _words(data, offsets)
                distinct, place = np.unique(own, return_inverse=True)
                words.append((distinct, np.bincount(place[np.repeat(learnt, tokens)], minlength=len(distinct))))
                texts.append(squeezed(data))
                lengths.append(squeezed(np.diff(offsets)))
            (codes, code_uses), (words, uses) = _merged(codes), _merged(words)
            yield pa.record_batch({
                "parcel": [parcel], "doc_ids": _one_list(batch.column("doc_id")), "held_out": _one_list(batch.column("held_out")),
                "texts": [texts], "lengths": [lengths], "n_codes": [len(codes)], "codes": [squeezed(codes)], "code_uses": [squeezed(code_uses)],
                "words": [words.tobytes()], "uses": [uses.astype("<i8").tobytes()],
            })
            parcel += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"parcel long, doc_ids array<{kind}>, held_out array<boolean>, texts array<binary>, lengths array<binary>, n_codes long"
    return docs.mapInArrow(run, f"{columns}, codes binary, code_uses binary, words binary, uses binary")


def _tally(parcels: DataFrame, count: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Sums over all parcels of what ``count`` makes of a parcel's codes and uses for each context length: ``(length, key, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0))] * (DEPTH + 1)
        for batch in batches:
            for row in range(batch.num_rows):
                codes, uses = (unsqueezed(batch.column(c).slice(row, 1), k)[0] for c, k in (("codes", np.uint64), ("code_uses", np.int64)))
                for length, (keys, n) in enumerate(held):
                    more, m = count(codes, uses, length)
                    held[length] = _summed(np.concatenate([keys, more]), np.concatenate([n, m]))
        for length, (keys, n) in enumerate(held):
            yield pa.record_batch({"length": np.full(len(keys), length), "key": keys.view(np.int64), "n": n.astype(np.int64)})

    return parcels.select("codes", "code_uses").mapInArrow(run, "length long, key long, n long").groupBy("length", "key").agg(F.sum("n").alias("n"))


def _common(parcels: DataFrame, asked: int) -> list[Common]:
    """The contexts with more than ``SHARE`` of the ``asked`` codes of all parcels, and the bytes after them.

    A context with that share has at least half of it in parcels where it has half the
    share or more, so only those are summed. There are no more than ``2 / SHARE`` of a length.
    """

    def often(codes: np.ndarray, uses: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        contexts, n = np.unique(np.sort(_ending(codes, length) >> np.uint64(8)), return_counts=True)
        kept = n >= len(codes) * SHARE / 2
        return contexts[kept], n[kept]

    found = _tally(parcels, often).where(F.col("n") >= asked * SHARE / 2).toPandas()
    contexts = [np.sort(found["key"][found["length"] == k].to_numpy(np.int64).view(np.uint64)) for k in range(DEPTH + 1)]

    def after(codes: np.ndarray, uses: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        keys = _ending(codes, length)
        kept = _find(contexts[length], keys >> np.uint64(8))[1] & (uses > 0)
        return keys[kept], uses[kept]

    counted = _tally(parcels, after).toPandas().sort_values("key")
    levels = [counted[counted["length"] == k] for k in range(DEPTH + 1)]
    return [Common(c, x["key"].to_numpy(np.int64).view(np.uint64), x["n"].to_numpy(float)) for c, x in zip(contexts, levels)]


def _dealt(codes: np.ndarray, common: list[Common]) -> np.ndarray:
    """A hash of the shortest ending of each code's context that isn't common: equal for all codes that share a context which isn't."""
    keys, live = codes >> np.uint64(8), np.arange(len(codes))
    for length in range(1, DEPTH + 1):
        endings = _ending(codes[live], length) >> np.uint64(8)
        known = _find(common[length].contexts, endings)[1]
        keys[live[~known]] = endings[~known] | np.uint64(length << 56)
        live = live[known]
    return mix(keys)


def _code_scores(parcels: DataFrame, common: list[Common], bits: int) -> DataFrame:
    """The natural logarithm of the probability of each code of each parcel: ``(parcel, part, scores)``, in the order of the codes.

    The leading ``bits`` of ``_dealt`` choose the part that a code goes to. So a part gets
    every use of the contexts it needs, and its piece of the trie lacks nothing.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, uses = (unsqueezed(batch.column(c).slice(row, 1), k)[0] for c, k in (("codes", np.uint64), ("code_uses", np.int64)))
                part = (_dealt(codes, common) >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << bits))])
                rows = [(k, squeezed(codes[order[a:b]]), squeezed(uses[order[a:b]])) for k, (a, b) in enumerate(pairwise(cuts.tolist())) if b > a]
                if rows:
                    parts, asked, used = zip(*rows)
                    yield pa.record_batch({"part": parts, "parcel": [batch.column("parcel")[row].as_py()] * len(rows), "codes": asked, "code_uses": used})

    def answer(table: pa.Table) -> pa.Table:
        (codes, sizes), (uses, _) = unsqueezed(table["codes"], np.uint64), unsqueezed(table["code_uses"], np.int64)
        distinct, place = np.unique(codes, return_inverse=True)
        uses = np.bincount(place, uses, len(distinct))
        piece = (_dealt(distinct, common) << np.uint64(bits)) // np.uint64(2**64 // PIECES)
        scores = np.zeros(len(distinct), "<f4")
        for k in range(PIECES):
            own = np.flatnonzero(piece == k)
            seen = own[uses[own] > 0]
            scores[own] = log_likelihood(build_levels(distinct[seen], uses[seen], common), distinct[own])
        answers = [squeezed(scores[place[a:b]]) for a, b in pairwise([0, *np.cumsum(sizes).tolist()])]
        return pa.table({"parcel": table["parcel"], "part": table["part"], "scores": answers})

    asked = parcels.select("parcel", "codes", "code_uses").mapInArrow(ask, "part long, parcel long, codes binary, code_uses binary")
    return map_groups(asked, "part", answer, "parcel long, part long, scores binary", rows=1)


def _word_totals(parcels: DataFrame, bits: int) -> DataFrame:
    """How often the training texts use each word of each parcel: ``(parcel, part, totals)``, in vocabulary order.

    A parcel asks once for a word, however many of its documents have it. The leading
    ``bits`` of a word's hash choose the part that counts it.
    """
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel, words, uses in zip(*(c.to_pylist() for c in batch.columns)):
                cuts = [0, *np.searchsorted(np.frombuffer(words, np.uint64), edges).tolist(), len(words) // 8]
                rows = [(k, parcel, words[8 * a : 8 * b], uses[8 * a : 8 * b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "parcel", "words", "uses"])

    def answer(table: pa.Table) -> pa.Table:
        words, uses = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("words", np.uint64), ("uses", np.int64)))
        distinct, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, uses, len(distinct)).astype("<i8")
        cuts = np.cumsum([0, *(len(w.as_py()) for w in table["words"])]) // 8
        answers = [totals[place[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        first = np.arange(table.num_rows) == 0
        return pa.table({"parcel": table["parcel"], "part": table["part"], "totals": answers, "distinct": first * int((totals > 0).sum()), "tokens": first * int(totals.sum())})

    asked = parcels.select("parcel", "words", "uses").mapInArrow(ask, "part long, parcel long, words binary, uses binary")
    return map_groups(asked, "part", answer, "parcel long, part long, totals binary, distinct long, tokens long", rows=1)


def _places(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the places of hashes among these sorted, distinct ones, which must have them all.

    As hashes are spread evenly, the leading bits of one lead to its place or just before it.
    """
    shift = np.uint64(63 - min(40, len(hashes).bit_length()))
    starts = np.concatenate([[0], np.cumsum(np.bincount((hashes >> shift).astype(np.int64), minlength=int(2**64 >> int(shift))))])

    def find(wanted: np.ndarray) -> np.ndarray:
        at = starts[(wanted >> shift).astype(np.int64)]
        live = np.flatnonzero(hashes[at] != wanted) if len(at) else at
        while len(live):
            at[live] += 1
            live = live[hashes[at[live]] != wanted[live]]
        return at

    return find


def _word_sums(words: list[np.ndarray], tokens: list[np.ndarray], totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each text are known, and the sum of the base-10 logarithms of their smoothed totals.

    ``words`` are the word hashes of a parcel's pieces and ``totals`` those of its vocabulary. Only one
    piece at a time needs room beside them. ``words`` is emptied.
    """
    vocabulary = np.sort(np.concatenate([np.unique(own) for own in words]))
    find, known, base = _places(vocabulary[_new(vocabulary)]), [], []
    for n in tokens:
        seen, cuts = totals[find(words.pop(0))], np.concatenate([[0], np.cumsum(n)])
        known.append(ragged_sum((seen > 0).astype(np.int64), cuts))
        base.append(ragged_sum(np.log10(seen + 0.5), cuts))
    return np.concatenate(known), np.concatenate(base)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``) by a model of those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    the base-10 log probability of the text under smoothed word frequencies and under
    prediction by partial matching. Tokens are the words and one end. A null text is
    empty and has only the end; a null ``held_out`` counts as false; repeated rows count
    and are scored each; without training texts all bytes are equally likely. The model
    knows every context of the training texts, however rare. A text longer than a parcel
    is scored whole, in a parcel of its own.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    parcels = stored(_parcels(docs), "parcels")
    asked = parcels.agg(F.coalesce(F.sum("n_codes"), F.lit(0))).first()[0]
    bits = max(4, (asked // PART_CODES).bit_length())
    common = _common(parcels, asked)
    totals = stored(_word_totals(parcels, bits), "word-totals")
    tokens_learnt, distinct = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    answers = totals.groupBy("parcel").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).getField("totals").alias("totals"))
    likely = _code_scores(parcels, common, bits).groupBy("parcel").agg(F.sort_array(F.collect_list(F.struct("part", "scores"))).getField("scores").alias("scores"))
    whole = np.log10(tokens_learnt + 0.5 * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {c: batch.column(c)[row] for c in batch.schema.names}
                codes = unsqueezed(batch.column("codes").slice(row, 1), np.uint64)[0]
                scores = np.zeros(len(codes))
                scores[np.argsort(_dealt(codes, common) >> np.uint64(64 - bits), kind="stable")] = unsqueezed(get["scores"].values, "<f4")[0]
                hashes = mix(codes)
                order = np.argsort(hashes)
                find, scores = _places(hashes[order]), scores[order]
                score, words, tokens = [], [], []
                for k in range(len(get["texts"])):
                    data, lengths = unsqueezed(get["texts"].values.slice(k, 1), np.uint8)[0], unsqueezed(get["lengths"].values.slice(k, 1), np.int64)[0]
                    offsets = np.concatenate([[0], np.cumsum(lengths)])
                    own, ends = grams(data, offsets)
                    score.append(ragged_sum(scores[find(mix(own))], ends))
                    own, n = _words(data, offsets)
                    words.append(own)
                    tokens.append(n)
                del codes, scores, hashes, order, find, own
                totals_of = np.frombuffer(b"".join(get["totals"].as_py()), "<i8")
                known, base = _word_sums(words, tokens, totals_of)
                n = np.concatenate(tokens)
                yield pa.record_batch({
                    "doc_id": get["doc_ids"].values, "held_out": get["held_out"].values, "n_tokens": n, "n_known": known,
                    "train_tokens": np.full(len(n), tokens_learnt), "base_score": base - n * whole, "score": np.concatenate(score) / np.log(10),
                })
                release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = parcels.drop("n_codes", "code_uses", "words", "uses").join(answers, "parcel").join(likely, "parcel")
    return joined.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
