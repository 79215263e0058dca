"""A run-length index of repetitive text: which long strings occur, and in which document first."""

from __future__ import annotations

import numpy as np

#: Ends each fragment; no byte of UTF-8 text.
STOP = 0xFF


def _ranks(keys: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, none of them above ``top``, and each key's rank among the distinct ones.

    Keys that leave room for their places are sorted together with these, several times as fast as places alone.
    """
    n = len(keys)
    if (top + 1) * n < 1 << 64:
        ordered = keys * np.uint64(n) + np.arange(n, dtype=np.uint64)
        ordered.sort()
        order = ordered.copy()
        ordered //= np.uint64(max(n, 1))
        order -= ordered * np.uint64(n)
        order = order.view(np.int64)
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.concatenate([[False], ordered[1:] != ordered[:-1]])[:n]
    del ordered
    ranks = np.empty(n, np.uint32)
    ranks[order] = np.cumsum(new, dtype=np.uint32)
    return order, ranks


class RunIndex:
    """The Burrows-Wheeler transform of fragments, kept as runs of equal bytes.

    Suffixes are sorted by their first ``length`` bytes. Those that agree on all of
    them form a class, which samples the smallest document that holds the string at
    its first entry. The sort doubles the compared prefix: ranks by 5 bytes give
    those by 10, 20 and so on up to ``length``, which must be 5 at least.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray, documents: np.ndarray, length: int):
        """``text`` holds the fragments, each followed by ``STOP`` at ``ends``; ``documents`` has one for each."""
        self.text, self.length, n = text, length, len(text)
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        order, ranks = _ranks(np.ndarray(n, np.uint64, padded, strides=(1,)).byteswap() >> np.uint64(24), (1 << 40) - 1)
        known = 5
        while known < length:
            step = min(known, length - known)
            kinds = int(ranks[order[-1]]) + 2
            both = ranks.astype(np.uint64) * np.uint64(kinds)
            both[: n - step] += ranks[step:] + np.uint64(1)
            del order, ranks
            order, ranks = _ranks(both, kinds * kinds - 1)
            del both
            known += step
        order = order.astype(np.int32)
        classes = ranks[order]
        self.class_of, self.class_start = classes, np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
        sizes = np.diff(np.concatenate([[-1], ends]))
        first = np.repeat(documents, sizes)
        first[np.repeat(ends.astype(np.int32), sizes) - np.arange(n, dtype=np.int32) < length] = np.iinfo(np.int64).max
        self.first_document = np.minimum.reduceat(first[order], self.class_start)
        del first
        self.ends, self.begins = ends, ends - sizes + 1
        self.sampled = ranks[np.maximum(ends - length, 0)].astype(np.int64)
        before = text[order - 1]
        starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        heads, sizes = before[starts].astype(np.int64), np.diff(np.append(starts, n))
        by_byte = np.argsort(heads, kind="stable")
        self.keys, self.sizes, self.n = (heads * n + starts)[by_byte], sizes[by_byte], n
        self.before = np.cumsum(self.sizes) - self.sizes

    def step(self, at: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """From the first suffix that starts with a string to the first that starts with ``byte`` and the string.

        Counting the byte in the runs before ``at`` takes one search. Runs are kept by
        byte, so the sizes before a run also count all smaller bytes.
        """
        wanted = byte.astype(np.int64) * self.n + at
        run = np.searchsorted(self.keys, wanted, "left") - 1
        some = np.maximum(run, 0)
        inside = np.minimum(wanted - self.keys[some], self.sizes[some])
        return np.where(run < 0, 0, self.before[some] + inside)

    def first_documents(self) -> np.ndarray:
        """For each byte of the text, the smallest document with the ``length`` bytes from there on.

        All fragments are streamed together from back to front, one byte a step, from the
        class sampled for each one's last string. The match is never longer than
        ``length``: falling back to the first suffix of the class drops what lies beyond.
        Bytes with less than ``length`` to go get the largest integer.
        """
        found = np.full(len(self.text), np.iinfo(np.int64).max)
        strings = self.ends - self.begins - self.length + 1
        order = np.argsort(-strings, kind="stable")
        order = order[: np.count_nonzero(strings > 0)]
        strings, place, classes = strings[order], self.ends[order] - self.length, self.sampled[order]
        found[place] = self.first_document[classes]
        for done in range(1, int(strings[0]) if len(strings) else 0):
            live = int(np.searchsorted(-strings, -done, "left"))
            place = place[:live] - 1
            classes = self.class_of[self.step(self.class_start[classes[:live]], self.text[place])]
            found[place] = self.first_document[classes]
        return found


def repeated_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """Mark each byte of the fragments' slices where a string of ``length`` starts that a smaller document has too.

    Returns one flag for each byte of the fragments, end to end.
    """
    sizes = ends - starts
    stops = np.cumsum(sizes + 1) - 1
    begins = stops - sizes
    source = np.repeat(starts - begins, sizes + 1) + np.arange(stops[-1] + 1 if len(stops) else 0)
    text = data[np.minimum(source, len(data) - 1)]
    text[stops] = STOP
    del source
    first = RunIndex(text, stops, documents, length).first_documents()
    own = np.ones(len(text), bool)
    own[stops] = False
    return (first < np.repeat(documents, sizes + 1))[own]


def covered(flags: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that the strings starting at flagged bytes cover: the slice, start and end of each, within the slice."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at, at
    new = np.concatenate([[True], (np.diff(at) > length) | (np.diff(owner[at]) > 0)])
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    own = owner[first]
    return own, first - offsets[own], last - offsets[own] + length
