"""Judges URLs by many rules while trying only a few of them on each.

A site rule names a host and the start of a path; it holds for subdomains and longer paths
too, and the longest that fits decides. Where none fits, patterns do. Every rule is kept
under the rarest word that a fitting URL must have, so that a URL's own words fetch the
few rules whose regular expressions are worth running on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WORD = re.compile(r"[A-Za-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The part before the first ``://``, the host, and the path up to a query or fragment.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``regex`` is tried on host and path in one; ``words`` are those, in small letters, that it can't fit without."""

    text: str
    verdict: str
    regex: str
    words: tuple[str, ...]
    is_site: bool


def _whole_words(text: str) -> tuple[str, ...]:
    """Words of a rule between characters that no word has; next to ``*`` or an end, a URL's word may be longer."""
    return tuple(re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", text.lower()))


def site(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with its subdomains, and for paths that start with ``path``."""
    text = f"{host.lower()}{path}"
    return Rule(text, verdict, rf"\A(?:[^/]*\.)?{re.escape(text)}", _whole_words(f".{text}"), True)


def pattern(verdict: str, text: str) -> Rule:
    """A rule for URLs with ``text`` anywhere, in any case: ``*`` is any characters, ``^`` an end or no letter or digit."""
    pieces = {"*": ".*", "^": r"(?:\A|\Z|[^A-Za-z0-9])"}
    regex = "".join(pieces.get(c) or re.escape(c) for c in text)
    return Rule(text, verdict, f"(?is){regex}", _whole_words(text), False)


#: Sites that offer gambling, drugs, loans or pornography, and pages that list others or serve an account.
UNWANTED_WORDS = [
    "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "lottery", "payday", "pharmacy",
    "pills", "poker", "porn", "replica", "sex", "slots", "viagra", "xxx",
]
UNWANTED_PAGES = ["/cart^", "/checkout^", "/login^", "/wp-admin^", "/wp-login.php^", "/tag/*/page/", "^sitemap*.xml^"]
PATTERNS = [pattern(BLOCK, f"^{word}^") for word in UNWANTED_WORDS] + [pattern(BLOCK, page) for page in UNWANTED_PAGES]


class RuleIndex:
    """Rules under the rarest of their words, by ``counts`` of words in the URLs; one without words is always tried."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]):
        self.by_word: dict[str, list] = defaultdict(list)
        self.always: list = []
        for rule in rules:
            entry = (rule, re.compile(rule.regex))
            if rule.words:
                self.by_word[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(entry)
            else:
                self.always.append(entry)

    def candidates(self, address: str) -> Iterator[tuple[Rule, re.Pattern]]:
        words = {word.lower() for word in WORD.findall(address)}
        return chain(self.always, *(self.by_word[word] for word in words & self.by_word.keys()))

    def decide(self, address: str) -> Rule | None:
        """The rule that decides: a site before a pattern, then the longest; of equal ones, one that blocks."""
        fitting = [rule for rule, regex in self.candidates(address) if regex.search(address)]
        return max(fitting, key=lambda r: (r.is_site, len(r.text), r.verdict == BLOCK, r.text), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path of a URL; both empty for a null and for text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER).alias("host"), path.alias("path")


def word_counts(addresses: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many addresses each of ``words`` occurs: no more rows than the rules have words."""
    found = addresses.select(F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))).alias("word"))
    return {r["word"]: r["count"] for r in found.where(F.col("word").isin(*words)).groupBy("word").count().collect()}


def judge(pages: DataFrame, sites: list[Rule], patterns: list[Rule] = PATTERNS) -> DataFrame:
    """A verdict for the ``url`` of every row: ``page_id, host, path, rule, verdict, pattern``.

    ``rule`` is the site rule that fits best, or null. Then a fitting ``pattern`` decides, or the URL is allowed, as
    is a row without one. Repeated rows each get their verdict; an empty table gives none; other columns don't matter.
    A URL may be of any length. The rules are settings and go to every task.
    """
    rules = [*sites, *patterns]
    addresses = pages.select("page_id", *host_and_path(F.col("url")))
    index = RuleIndex(rules, word_counts(addresses, {word for rule in rules for word in rule.words}))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.decide(h + p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            columns = {
                "rule": [r.text if r and r.is_site else None for r in found],
                "verdict": [r.verdict if r else ALLOW for r in found],
                "pattern": [r.text if r and not r.is_site else None for r in found],
            }
            arrays = [*batch.columns, *(pa.array(c, pa.string()) for c in columns.values())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, *columns])

    types = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string"
    return addresses.mapInArrow(decide, f"{types}, rule string, verdict string, pattern string")
