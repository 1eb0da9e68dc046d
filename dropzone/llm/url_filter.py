"""URL filter: site rules first, then a weighted vocabulary of terms.

A page is judged by the longest site rule that fits its URL. Where none fits,
an Aho-Corasick automaton finds every vocabulary term in the URL in one pass.
A term counts only where it stands alone: the characters before and after it
are neither letters nor digits. Each different term adds its weight once, and a
page is rejected at ``BLOCK_WEIGHT``. A strict term weighs as much by itself; soft
terms weigh less, so that it takes several of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, with_fields

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK_WEIGHT = 4

# Terms by weight. Plurals in -s need no entry of their own.
TERMS_BY_WEIGHT = {
    # Strict: hardly any good site has these in its address.
    4: (
        "porn", "porno", "pornhub", "xxx", "hentai", "milf", "camgirl", "sexcam", "sex-cam", "sexchat", "blowjob", "gangbang",
        "casino", "sportsbook", "viagra", "cialis", "levitra", "tramadol", "xanax",
        "warez", "keygen", "nulled", "malware", "phishing",
    ),
    # Mostly such sites, but also advice, news and research about them.
    3: (
        "nude", "escort", "erotic", "fetish", "striptease", "webcam-girl", "jackpot", "roulette", "blackjack", "betting",
        "pills", "steroid", "payday", "torrent", "crack", "cracked", "serial-key", "spam",
    ),
    # Common on such sites and on good ones.
    2: ("adult", "sex", "sexy", "naked", "gambling", "poker", "slot", "bet", "pharmacy", "prescription", "replica", "loan", "hack"),
    # Sales talk, which only adds to other signs.
    1: ("free", "cheap", "discount", "bonus", "win", "download", "hot", "girl", "dating", "credit", "cash", "deal", "unlimited"),
}
TERM_WEIGHTS = {term: weight for weight, terms in TERMS_BY_WEIGHT.items() for term in terms}


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @classmethod
    def parse(cls, verdict: str, text: str) -> SiteRule:
        """``example.com/en/`` is the host ``example.com`` with the path ``/en/``."""
        host, slash, path = text.partition("/")
        return cls(verdict, host.lower(), slash + path)


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, list[SiteRule]], host: str, path: str) -> SiteRule | None:
    """Of the rules for ``host`` or a parent domain whose path starts ``path``, the longest."""
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (best is None or len(rule.text) > len(best.text)):
                best = rule
        host = host.partition(".")[2]
    return best


def term_automaton(terms: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton over the lower-cased terms and their plurals; each value is the term and the length found."""
    automaton = ahocorasick.Automaton()
    known = {term.lower() for term in terms if term}
    for term in known:
        automaton.add_word(term, (term, len(term)))
        if term + "s" not in known:
            automaton.add_word(term + "s", (term, len(term) + 1))
    automaton.make_automaton()
    return automaton


def terms_found(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """The different terms that stand alone in ``url``, whose percent escapes are read as what they stand for."""
    text = unquote(url).lower()
    found = set()
    if len(automaton):
        for end, (term, length) in automaton.iter(text):
            start = end - length
            if (start < 0 or not text[start].isalnum()) and not text[end + 1 : end + 2].isalnum():
                found.add(term)
    return found


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[SiteRule] = (),
    weights: Mapping[str, int] = TERM_WEIGHTS,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``term_weight``.

    ``rule`` is the text of the rule that decided, or null where the vocabulary
    did. A term of ``block_weight`` or more is strict. ``term_weight`` sums up the
    terms found, also where a rule decided. A null or empty URL, or one without ``://``, has an empty host and
    path and fits no rule; a null URL holds no terms and is allowed. Every row
    is judged by itself, so repeated rows get equal results. Input columns
    named like a result are replaced.
    """
    by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    names = ["rule", "verdict", "strict_terms", "soft_terms", "term_weight"]
    by_term = {term.lower(): weight for term, weight in weights.items()}
    fields = "struct<rule:string,verdict:string,strict_terms:array<string>,soft_terms:array<string>,term_weight:int>"

    @F.arrow_udf(fields)
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = term_automaton(by_term)
        for urls, hosts, paths in batches:
            rows = []
            for text, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist(), strict=True):
                rule = longest_rule(by_host, host, path)
                found = sorted(terms_found(automaton, text or ""))
                weight = sum(by_term[term] for term in found)
                strict = [term for term in found if by_term[term] >= block_weight]
                soft = [term for term in found if by_term[term] < block_weight]
                by_terms = "block" if weight >= block_weight else "allow"
                rows.append((rule and rule.text, rule.verdict if rule else by_terms, strict, soft, weight))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            texts = pa.list_(pa.string())
            types = (pa.string(), pa.string(), texts, texts, pa.int32())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    address = quoted(url)
    host, path = url_host(address), url_path(address)
    verdict = judge(address, host, path)
    judged = F.struct(host.alias("host"), path.alias("path"), *[verdict[name].alias(name) for name in names])
    return with_fields(pages, judged, ["host", "path", *names])
