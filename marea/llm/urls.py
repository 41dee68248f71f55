"""URL filters: host and path rules first, then a weighted vocabulary.

A URL that no rule covers is scanned once with an Aho-Corasick automaton over
all terms. A term counts only where it stands as a word of its own, and each
distinct term counts once. The URL is blocked when the weights reach 1: one
strict term is enough, soft terms must come together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Terms that mark a site or page by themselves.
STRICT_TERMS = (
    "camgirls", "casino", "cheap-pills", "escorts", "free-followers", "hardcore", "malware", "onlinepharmacy",
    "payday-loans", "phishing", "porn", "porno", "sportsbetting", "spam-farm", "torrent", "viagra", "warez", "xxx",
)
# Terms that also occur on harmless pages.
SOFT_TERMS = (
    "adult", "betting", "bonus", "cheap", "clickbait", "coupon", "crack", "deals", "discount", "farm", "free",
    "gambling", "hot", "jackpot", "keygen", "loans", "nude", "pills", "poker", "promo", "sex", "slots", "spam", "win",
)
VOCABULARY = {term: 1.0 for term in STRICT_TERMS} | {term: 0.5 for term in SOFT_TERMS}

Rule = tuple[str, str, str]  # host, path, verdict

SITE_RULES: tuple[Rule, ...] = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    stop = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return rest[:end].translate(_UPPER_TO_LOWER), path[:stop]


def match_rule(host: str, path: str, by_host: Mapping[str, Sequence[Rule]]) -> Rule | None:
    """The longest rule for the host or one of its parent domains whose path starts the given path."""
    fits, suffix = [], host
    while suffix:
        fits += [r for r in by_host.get(suffix, ()) if path.startswith(r[1])]
        suffix = suffix.partition(".")[2]
    return max(fits, key=lambda r: (len(r[0]) + len(r[1]), r), default=None)


@cache
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def distinct_terms(url: str, terms: tuple[str, ...]) -> set[str]:
    """The terms that stand in the URL with no letter or digit beside them."""
    text = url.lower()
    hits = set()
    for last, term in _automaton(terms).iter(text) if terms else ():
        before, after = text[last - len(term):last - len(term) + 1] if last >= len(term) else "", text[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            hits.add(term)
    return hits


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES,
               vocabulary: Mapping[str, float] = VOCABULARY) -> DataFrame:
    """Per row of `pages` (page_id, url, any other columns): page_id, host,
    path, rule, verdict (allow or block), terms and weight.

    `rule` is null where the vocabulary decides. A null or malformed URL has
    an empty host and path; its text is still scanned for terms."""
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule[0], []).append(rule)
    terms = tuple(sorted(vocabulary))
    weights = dict(vocabulary)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule = match_rule(host, path, by_host)
                hits = sorted(distinct_terms(url or "", terms))
                weight = sum(weights[t] for t in hits)
                verdict = rule[2] if rule else "block" if weight >= 1 else "allow"
                rows.append((host, path, rule and rule[0] + rule[1], verdict, hits, weight))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.string()] * 4 + [pa.list_(pa.string()), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["page_id", "host", "path", "rule", "verdict", "terms", "weight"])

    return pages.select("page_id", "url").mapInArrow(
        judge, "page_id bigint, host string, path string, rule string, verdict string, terms array<string>, weight double")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page address of a folder under the site rules."""
    return judge_urls(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
