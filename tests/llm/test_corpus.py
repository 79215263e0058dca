"""Corpus operators against brute force, on small made-up rows with the odd cases among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm import bpe, mixing, packing, ppm, quality, repeats, sharding, simhash, sketches, token_files
from staffline.llm.boosting import fit
from staffline.llm.run_index import RunIndex, _ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, start int, n long, seed string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "of", "Été", "naïve", "x", *("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(400))]
    text = lambda n: " ".join(rng.choices(words, k=n))
    long = text(3000)
    shared = text(70)
    return [
        long, None, "", " \t\n", "one", "one", text(60), text(80) + "\n" + shared + "\n" + text(40), text(30) + " " + shared + text(50), long,
        long.replace("the", "of", 1), "ab" * 400, "ab" * 300, "日本語 テキスト " * 40, text(120) + "  double  space \n \n", *(text(rng.randint(1, 300)) for _ in range(60)),
    ]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, ["b", "a", None, "c", "é"][i % 5], 1, 2, "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_entries_of_many_chunks_of_text_are_sent_together():
    rng = random.Random(4)
    texts = [" ".join(made_up_words(rng, 1000)) for _ in range(400)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (held,) = repeats._gathered(iter([batch]))
    assert len(held) > 1
    _, ids, starts, counts, rows = (np.concatenate(c) for c in zip(*held))
    assert (ids == rows).all() and counts.sum() == sum(len(t) - 49 for t in texts)
    assert (starts[np.flatnonzero(np.diff(ids, prepend=-1))] == 0).all()


def test_repeated_strings_match_brute_force(docs, rows, empty):
    seen: set[bytes] = set()
    expected = {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = [False] * len(raw)
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + 50] = [True] * 50
        seen.update(own)
        spans = sum(b and not a for a, b in pairwise([False, *gone]))
        expected[i] = (len(raw), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(raw, gone) if not g)).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.repeats_report(docs).collect()} == expected
    assert repeats.repeats_report(empty).count() == 0
    kept = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert kept[9].text == "" and kept[1].text is None and kept[0].text == rows[0][1] and kept[0].seed == "other"


def test_run_index_steps_to_the_first_suffix():
    text = np.frombuffer(b"banana bandana banana\xff", np.uint8)
    index = RunIndex(text, np.array([len(text) - 1]), np.array([3]), 9)
    at, suffixes = np.array([0]), sorted(bytes(text[i:]) for i in range(len(text)))
    for start in range(1, 6):
        at = index.step(at, text[[6 - start]])
        assert at[0] == next(k for k, s in enumerate(suffixes) if s.startswith(b"banana"[6 - start :]))


@pytest.mark.parametrize("top", [6, 2**62])
def test_ranks_of_keys_with_and_without_room_for_places(top):
    keys = np.array([5, 0, 6, 5, 0, 3], np.uint64)
    order, ranks = _ranks(keys, top)
    assert keys[order].tolist() == [0, 0, 3, 5, 5, 6] and sorted(order.tolist()) == list(range(6))
    assert ranks.tolist() == [2, 0, 3, 2, 0, 1]


def test_near_duplicates_match_brute_force(docs, rows, empty):
    prints = {}
    for i, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(group.values())


def test_links_are_the_same_when_a_large_group_is_split(monkeypatch, spark):
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    near = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, 5))) for _ in range(300)])
    prints = spark.createDataFrame([(int(x),) for x in near.view(np.int64)], "fingerprint long")
    group = np.arange(len(near))
    for i in range(len(near)):
        close = np.flatnonzero(np.bitwise_count(near ^ near[i]) <= 4)
        group[np.isin(group, group[close])] = group[close].min()
    monkeypatch.setattr(simhash, "PART", 40)
    roots = {r.node: r.root for r in simhash.components(simhash.link_fingerprints(prints, 4)).collect()}
    found = [roots.get(int(x), int(x)) for x in near.view(np.int64)]
    assert len(set(found)) == len(set(group)) and len(set(zip(found, group.tolist()))) == len(set(found))


def test_mix_takes_what_each_source_is_due(spark, empty):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None, "c"]), rng.randint(0, 400)) for i in range(4000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    weights, left, targets = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        over = [s for s, w in weights.items() if s not in targets and level * w > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
    targets |= {s: level * w for s, w in weights.items() if s not in targets}
    for source in sizes:
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(targets[source]) and own[0].source_size == sizes[source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(targets[source], rel=0.01)
    assert max(r.copies for r in mixed) <= 2 and len(mixed) == len(rows)
    assert mixing.mix_of_documents(empty).count() == 0


def test_scores_match_word_frequencies_and_beat_them(docs, rows, empty):
    tokens = {i: [*WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = counts.total()
    scored = ppm.score_documents(docs.withColumn("held_out", F.col("doc_id") % 5 == 1)).collect()
    for r in scored:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
    assert all(r.score < 0 for r in scored)
    assert ppm.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_scores_know_what_a_large_corpus_has_once(monkeypatch, spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    common, rare = " ".join(rng.choices(words, k=3000)), "Quixotic zephyrs vex my jumbled fjords"
    texts = [(i, common, False) for i in range(250)] + [(250, rare, False), (251, rare, True), (252, "", None)]
    monkeypatch.setattr(ppm, "PARCEL_BYTES", 500_000)
    monkeypatch.setattr(ppm, "PIECE_BYTES", 100_000)
    got = {r.doc_id: r.score for r in ppm.score_documents(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    codes, cuts = ppm.grams(*ppm.streams([common.encode(), rare.encode(), b""]))
    levels = ppm.build_levels(codes, np.repeat([250, 1, 1], np.diff(cuts)))
    scores = [x.sum() / np.log(10) for x in np.split(ppm.log_likelihood(levels, codes), cuts[1:-1])]
    assert [got[0], got[250], got[251], got[252]] == pytest.approx([scores[0], scores[1], scores[1], scores[2]], rel=1e-5)
    assert got[251] > -0.5 * len(rare)


def test_byte_probabilities_add_up_to_one(rows):
    levels = ppm.build_levels(*np.unique(ppm.grams(*ppm.streams([(r[1] or "").encode() for r in rows]))[0], return_counts=True))
    contexts = ppm.grams(*ppm.streams([b"the of abcdef", b"zzz \xff"]))[0] >> np.uint64(8) << np.uint64(8)
    for context in contexts:
        assert np.exp(ppm.log_likelihood(levels, context | np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1)


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    x, y, both = map(sketches.decode, sketches.sketch_texts([a.encode(), b.encode(), " ".join(words).encode()]))
    assert sketches.resemblance(x, y) == pytest.approx(1 / 3, abs=0.13)
    assert sketches.containment(x, both) > 0.75 and sketches.distinct_shingles(both) == pytest.approx(3000, rel=0.3)
    assert sketches.resemblance(*[sketches.decode(s) for s in sketches.sketch_texts([b"", b" "])]) == 1
    parts = spark.createDataFrame([(1, a), (1, " ".join(words[1996:])), (2, None)], "key long, text string")
    merged = {r.key: r.fingerprint for r in sketches.merge_sketches(sketches.with_sketches(parts, {"text": "fingerprint"}), "key").collect()}
    assert merged == {1: sketches.encode(both), 2: ""}


def test_quality_counts_and_verdicts(docs, rows, empty):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for r in quality.judge(docs, labels).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines, again = set(), 0
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in lines
            lines.add(line)
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert quality.good_documents(empty, labels).count() == 0


def test_trees_learn_and_keep_to_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7)).astype(float)
    trees = fit(x[:3000], y[:3000], np.array([1, -1, 0]))
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    raised = np.repeat(x[3000:3050], 20, 0)
    raised[:, 0] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(trees.score(raised).reshape(50, 20), axis=1) >= -1e-12).all()


def test_word_by_word_ids_are_the_tokenizer_s():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["a  b", "a   b  ", " x", "x\n \ny", "it's 3.5% 'll", "a 　b", "", *(t or "" for t in made_up_texts())]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in bpe.WordEncoder(path)(texts)] == [e.ids for e in whole]


def test_word_sums_take_room_for_one_piece_of_a_parcel():
    rng = np.random.default_rng(2)
    kinds = np.sort(rng.integers(0, 2**64, 1000, np.uint64))
    pieces = [kinds[rng.integers(0, 1000, 200_000)] for _ in range(10)]
    pieces[0][:1000] = kinds
    totals, tokens = np.arange(1000), [np.array([150_000, 50_000])] * 10
    seen = np.searchsorted(kinds, np.concatenate(pieces)).reshape(-1, 50_000)
    texts = lambda x: np.stack([x[0::4] + x[1::4] + x[2::4], x[3::4]], 1).ravel()
    tracemalloc.start()
    known, base = ppm._word_sums(pieces, tokens, totals)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (known == texts((seen > 0).sum(1))).all() and np.allclose(base, texts(np.log10(seen + 0.5).sum(1)))
    assert peak < 12_000_000, peak


def test_words_that_texts_repeat_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encode = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    encode.known = Counted()
    texts = ["a few words " * 500, "words a few " * 500]
    assert encode(texts) == encode._encode(texts)
    assert encode.known.lookups < 20


def test_packing_fills_sequences_without_gaps(monkeypatch, docs, empty):
    monkeypatch.setattr(packing, "GROUP", 20)
    placed = packing.packed_documents(docs, room=256).collect()
    by_sequence, by_document = {}, {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for items in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(items))])
        assert [o for o, _ in sorted(items)] == ends[:-1].tolist() and ends[-1] <= 256
    for cut in by_document.values():
        assert all(n == 256 for p, _, n in cut if p) and sorted(cut)[0][1] == 0
    assert len(by_document) == docs.count() and packing.packed_documents(empty).count() == 0
    lengths = np.array([r.length for r in placed])
    assert packing.fewest(lengths, 256) <= len(by_sequence) <= packing.fewest(lengths, 256) * 1.1 + 1


def test_shards_differ_by_one_and_move_little(docs, empty):
    keyed = docs.withColumn("key", sharding.text_key())
    slots: dict[int, list[int]] = {}
    for r in sharding.shard_documents(keyed, 7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty.withColumn("key", sharding.text_key())).count() == 0
    counts = {a: 10 for a in range(sharding.ARCS)}
    before, after = ({(a, k): s for a, x, y, s, _ in sharding.fill_ring(counts, n, 0.25) for k in range(x, y)} for n in (20, 21))
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)


def test_token_files_of_any_block_size(spark, tmp_path):
    files = {"a.bin": [5, 6, 0, 0, 7, 8, 9, 0], "b.bin": [1, 2, 3], "c.bin": [], "d.bin": [0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    expected = {("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 3, True), ("b.bin", 0, 0, 3, False), ("d.bin", 0, 0, 0, True)}
    for block in (2, 6, 1000):
        assert {tuple(r) for r in token_files.count_tokens(spark, str(tmp_path), 0, block_bytes=block).collect()} == expected


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=8)) for _ in range(n)]


def test_rows_with_equal_or_no_ids_are_judged_each(spark):
    rng = random.Random(6)
    long, other = " ".join(made_up_words(rng, 80)), " ".join(made_up_words(rng, 80))
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (None, other), (2, "short"), (None, "short"), (1, "short")], "doc_id long, text string")
    ids = lambda df: sorted((r.text, r.doc_id or 0) for r in df.collect())
    assert ids(simhash.one_of_each(rows)) == sorted([(long, 1), (other, 0), ("short", 1)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ids(quality.good_documents(rows, labels)) == sorted([(long, 1), (long, 1), (long, 0), (other, 0)])
