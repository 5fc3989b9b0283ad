"""Judge URLs by pattern rules, of which only a few are tried on each.

Every URL that a rule fits holds the rule's literal tokens.  So a rule is looked
up by the rarest of them, as counted over all URLs: a URL's own tokens fetch the
rules to try, and only those run their regular expressions.  The work for a URL
depends on its tokens, hardly on the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits that stand together are a token; A-Z count as a-z.
TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A pattern and what it says about the URLs that it fits: ``allow`` or ``block``.

    A pattern fits a host and path from their beginning on, or with ``||`` in
    front from the beginning of any subdomain on.  ``*`` stands for any
    characters but ``/``, and ``^`` for one that is neither letter nor digit, or
    for the end.  ``listed`` rules name their sites; they come before general ones.
    """

    pattern: str
    verdict: str
    listed: bool = False

    @classmethod
    def of_site(cls, host: str, path: str, verdict: str) -> UrlRule:
        """The rule for paths of a host and its subdomains that begin with ``path``."""
        return cls(f"||{host}{path}", verdict, listed=True)

    @property
    def name(self) -> str:
        """The pattern without its anchor."""
        return self.pattern.removeprefix("||")

    def expression(self) -> re.Pattern[str]:
        """A regular expression for a host and path."""
        special = {"*": "[^/]*", "^": "(?:[^A-Za-z0-9]|$)"}
        body = "".join(special.get(each, re.escape(each)) for each in self.name)
        return re.compile((r"(?:[^/]*\.)?" if self.pattern.startswith("||") else "") + body)

    def tokens(self) -> list[str]:
        """The tokens that every URL which the rule fits holds whole.

        A token at the pattern's end or beside a ``*`` may be part of a longer
        one in the URL, so it doesn't count.
        """
        text = self.name
        return [each.group().lower() for each in TOKEN.finditer(text)
                if text[:each.start()][-1:] != "*" and text[each.end():][:1] not in ("", "*")]


#: Words in host names of sites that training text should not come from.
UNWANTED_WORDS = ["adult", "porn", "xxx", "sex", "escort", "casino", "poker", "betting", "slots", "viagra", "cialis", "payday", "torrent", "warez"]
UNWANTED_SITES = [UrlRule(f"||{before}{word}^", "block") for word in UNWANTED_WORDS for before in ("", "*-")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with a-z for A-Z, and the path without query and fragment; both empty for a null URL or one without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def _tokens(text: str) -> set[str]:
    return {each.lower() for each in TOKEN.findall(text)}


def token_counts(sites: DataFrame, wanted: set[str]) -> dict[str, int]:
    """How many rows of ``site`` hold each of the wanted tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for site in batch["site"].to_pylist():
                found.update(_tokens(site) & wanted)
        yield pa.RecordBatch.from_pydict({"token": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    counted = sites.select("site").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {row["token"]: row["n"] for row in counted.toLocalIterator()}


class RuleIndex:
    """Rules by their rarest token, in the order in which they decide."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self.rules = sorted(set(rules), key=lambda rule: (not rule.listed, -len(rule.name), rule.name, rule.verdict))
        self.expressions = [rule.expression() for rule in self.rules]
        self.by_token: dict[str, list[int]] = defaultdict(list)
        #: Rules without a literal token are tried on every URL.
        self.others: list[int] = []
        for at, rule in enumerate(self.rules):
            tokens = rule.tokens()
            (self.by_token[min(tokens, key=lambda token: (counts.get(token, 0), token))] if tokens else self.others).append(at)

    def candidates(self, site: str) -> list[int]:
        """The rules to try on a host and path."""
        return sorted(self.others + [at for token in _tokens(site) for at in self.by_token.get(token, ())])

    def deciding(self, site: str) -> UrlRule | None:
        """The first rule that fits a host and path."""
        return next((self.rules[at] for at in self.candidates(site) if self.expressions[at].match(site)), None)


def with_url_verdict(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``; columns of these names are replaced.

    Of the rules that fit a URL, listed ones come first, then longer ones, then
    those first in text order.  ``rule`` names the listed rule that decided, and
    ``pattern`` the general one.  URLs that no rule fits are allowed, null and
    unreadable ones among them.  The rules go to every task, so they should fit
    in memory; every row stays, and rows are never shuffled.
    """
    host, path = host_and_path(F.col(url))
    names = ["host", "path", "rule", "pattern", "verdict"]
    kept = [name for name in pages.columns if name not in names]
    rules = list(rules)
    wanted = {token for rule in rules for token in rule.tokens()}
    index = RuleIndex(rules, token_counts(pages.select(F.concat(host, path).alias("site")), wanted))

    @F.arrow_udf("struct<rule:string,pattern:string,verdict:string>")
    def judge(sites: pa.Array) -> pa.Array:
        found = [index.deciding(site) for site in sites.to_pylist()]
        return pa.array([{"rule": None, "pattern": None, "verdict": "allow"} if rule is None else
                         {"rule": rule.name if rule.listed else None, "pattern": None if rule.listed else rule.name, "verdict": rule.verdict}
                         for rule in found], pa.struct([("rule", pa.string()), ("pattern", pa.string()), ("verdict", pa.string())]))

    return (pages.select(*kept, host.alias("host"), path.alias("path"))
            .withColumn("_verdict", judge(F.concat("host", "path")))
            .select(*kept, "host", "path", "_verdict.*"))
