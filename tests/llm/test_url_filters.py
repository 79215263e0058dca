"""URL rules found by their rarest word against all rules tried on every URL."""

from __future__ import annotations

import random
import re

from staffline.llm import url_filters as urls

SITES = [
    urls.site("allow", "org"), urls.site("block", "example.org", "/es/"), urls.site("block", "example.org", "/en/1"),
    urls.site("allow", "com", "/fr/"), urls.site("block", "com", "/de/"), urls.site("allow", "a-b.net", "/X/"),
]
ODD = [
    None, "", "example.org/en/1", "http://", "http://org", "HTTP://EXAMPLE.org/en/12?x=/es/", "http://example.org/EN/1",
    "a://b://example.org/es/", "http://notexample.org/es/1", "http://example.org:80/en/1", "x://example.org#/en/1",
    "http://www.Casino-win.com/de/1", "http://www.casinos.net/", "http://a-b.net/x/cart", "http://a-b.net/X/cart", "http://x.net/tag/a/page/2",
    "http://é.org/\nen/", "http://x.com/" + "de/" * 50_000,
]


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in found[1]) if found else ""
    return host, found[2] if found else ""


def verdict(url):
    """The longest site rule that fits, by plain comparison; else any pattern of all."""
    host, path = parts(url)
    fits = []
    for rule in SITES:
        site, _, start = rule.text.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    if fits:
        best = max(fits, key=lambda r: len(r.text))
        return host, path, best.text, best.verdict
    blocked = any(re.search(rule.regex, host + path) for rule in urls.PATTERNS)
    return host, path, None, "block" if blocked else "allow"


def test_same_verdicts_as_all_rules_tried(spark):
    rng = random.Random(2)
    hosts = ["example.org", "m.example.org", "shop.com", "a-b.net", "free-bets.com", "x.y"]
    paths = ["/en/1", "/en/2", "/es/a", "/fr/", "/de/page", "", "/X/1", "/poker/en", "/checkout"]
    some = [f"https://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/de/', '#top'])}" for _ in range(300)]
    rows = [(i, url, "kept out") for i, url in enumerate([*ODD, *some])]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, SITES).collect()}
    assert got == {i: verdict(url) for i, url, _ in rows}
    assert urls.judge(pages.limit(0), SITES).count() == 0


def test_only_rules_with_a_shared_word_are_tried():
    index = urls.RuleIndex([*SITES, urls.pattern("block", "*ads*")], {"org": 90, "example": 50, "es": 3, "en": 40, "com": 80})
    tried = lambda address: {rule.text for rule, _ in index.candidates(address)}
    assert tried("example.org/en/2") == {"org/", "example.org/en/1", "*ads*"}
    assert tried("x.net/de/") == {"com/de/", "*ads*"}
