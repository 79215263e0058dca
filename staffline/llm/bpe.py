"""Token ids of many texts by a public byte-level BPE vocabulary, at the speed of a dictionary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a worker remembers.
REMEMBERED = 1_200_000
#: Words encoded as one text.
TOGETHER = 100


class WordEncoder:
    """Encode texts by their distinct words and remember each word's ids.

    Byte-level BPE never merges across the start of a word with its leading space, so
    a text's ids are those of its parts between spaces. Only a space that other white
    space follows can belong to a longer run; a text with one is encoded whole.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words, each with a leading space and without white space in it, encoded on lines of one text."""
        lines = ["\n".join([" " + w for w in words[a : a + TOGETHER]]) for a in range(0, len(words), TOGETHER)]
        out: list[bytes] = []
        for ids in self._encode(lines):
            cuts = np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_end) * 4
            out += [ids[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(ids)])]
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        cut = [t.partition(" ") for t in texts]
        heads = self._encode([head for head, _, _ in cut])
        parts = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut], pa.string()), " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, distinct))
        new = [w for w, ids in zip(distinct, found) if ids is None and w not in known]
        whole = [w for w in new if w.split() == [w]]
        known.update(zip(whole, self._encode_words(whole), strict=True))
        spaced = [w for w in new if w not in known]
        known.update(zip(spaced, self._encode([" " + w for w in spaced])))
        known.update((w, None) for w in spaced if not w or w[0].isspace())
        ids = pa.array([known[w] if ids is None else ids for w, ids in zip(distinct, found)], pa.binary()).take(words.indices)
        ends = np.cumsum([0, *pc.list_value_length(parts).fill_null(0).to_pylist()])
        cuts = np.concatenate([[0], np.cumsum(pc.binary_length(ids).fill_null(0).to_numpy(), dtype=np.int64)])[ends].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        out = [head + joined[a:b] for head, a, b in zip(heads, cuts[:-1], cuts[1:])]
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(ids.is_null()), "right") - 1).tolist()
        for k, whole_text in zip(odd, self._encode([texts[k] for k in odd])):
            out[k] = whole_text
        return out


@lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = False) -> WordEncoder:
    """The worker's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path, special_as_text)
