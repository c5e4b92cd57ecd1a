"""Filtering urls by pattern rules that are indexed by their rarest token."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import small_table

TOKEN = r"[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` urls by ``pattern``: a host and the start of a
    path, such as ``example.org/ads/``. The rule holds for the host and its
    subdomains. ``*`` stands for any characters, within a host for those of the
    host only; alone before the path, for any host and any folders above."""

    verdict: str
    pattern: str

    def regex(self) -> str:
        host, slash, path = self.pattern.partition("/")
        within = ".*" if host == "*" else "[^/]*"
        return (r"(?:[^/]*\.)?" + within.join(map(re.escape, host.split("*")))
                + ".*".join(map(re.escape, (slash + path).split("*"))))

    def tokens(self) -> list[str]:
        """Tokens that every url under the rule has. One next to a ``*`` or at
        the end may go on in the url, so it isn't among them."""
        return re.findall(rf"(?<![A-Za-z0-9*]){TOKEN}(?![A-Za-z0-9*]|$)", self.pattern)


#: Advertising and tracking paths of any host.
COMMON_RULES = (
    UrlRule("block", "*/ads/"),
    UrlRule("block", "*/adserver/"),
    UrlRule("block", "*/banner/"),
    UrlRule("block", "*/pixel/"),
    UrlRule("block", "*/tracking/"),
)

@dataclass(frozen=True)
class HostWord:
    """``allow`` or ``block`` urls whose host has ``pattern`` as a whole word."""

    verdict: str
    pattern: str

    def regex(self) -> str:
        return rf"[^/]*(?<![A-Za-z0-9]){re.escape(self.pattern)}(?![A-Za-z0-9])"

    def tokens(self) -> list[str]:
        return [self.pattern]


#: Words of host names that stand for spam, gambling, advertising or tracking.
UNWANTED_HOST_WORDS = (
    "spam", "pills", "viagra", "cialis", "payday", "escort", "escorts", "warez",
    "casino", "casinos", "bet", "bets", "betting", "gambling", "poker", "jackpot", "roulette",
    "ad", "ads", "adserver", "adservice", "banner", "banners", "popunder", "doubleclick",
    "tracker", "trackers", "tracking", "pixel", "beacon", "clicktrack",
)
#: The same for folders of a path.
UNWANTED_FOLDERS = ("ads", "adserver", "banner", "banners", "pixel", "tracking", "casino",
                    "gambling", "betting", "viagra")
UNWANTED = (*(HostWord("block", x) for x in UNWANTED_HOST_WORDS),
            *(UrlRule("block", f"*/{x}/") for x in UNWANTED_FOLDERS))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_index(rules: Sequence[UrlRule | HostWord], counts: dict[str, int]
               ) -> dict[str | None, list[int]]:
    """Rules by their rarest token, going by ``counts``; under None those that
    have no token to go by."""
    index: dict[str | None, list[int]] = {}
    for number, rule in enumerate(rules):
        tokens = sorted(rule.tokens(), key=lambda t: (counts.get(t, 0), t))
        index.setdefault(tokens[0] if tokens else None, []).append(number)
    return index


class RuleSet:
    """Finds the rule that decides on a url. An expression is compiled when a
    url first needs it."""

    def __init__(self, rules: Sequence[UrlRule | HostWord], counts: dict[str, int]) -> None:
        self.rules, self.index = list(rules), rule_index(rules, counts)
        self.compiled: dict[int, re.Pattern] = {}

    def _fits(self, number: int, url: str) -> bool:
        if number not in self.compiled:
            self.compiled[number] = re.compile(self.rules[number].regex(), re.DOTALL)
        return self.compiled[number].match(url) is not None

    def best(self, url: str) -> UrlRule | HostWord | None:
        tokens = {None, *re.findall(TOKEN, url)} & self.index.keys()
        fits = [i for t in tokens for i in self.index[t] if self._fits(i, url)]
        number = min(fits, key=lambda i: (-len(self.rules[i].pattern), i), default=None)
        return None if number is None else self.rules[number]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule | HostWord], url_col: str = "url",
               default: str = "allow", general: Sequence[UrlRule | HostWord] = ()) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the pattern that decides, or null) and
    ``verdict``.

    Of the rules that fit a url, the longest pattern decides, then the first.
    Where none fits, the ``general`` rules give the verdict in the same way, but
    ignore the case of the url and leave ``rule`` null. Where none of those fits
    either, the verdict is ``default``. Each rule is filed under that of its
    tokens which the fewest urls have; a url runs the regular expressions
    of only those rules that its own tokens lead to. The rules are a setting
    given by the caller, and every task gets them whole.

    Urls that are null or have no ``://`` have an empty host and path. Rows
    are judged one by one, so repeated rows stay. Input columns named as an
    added one are replaced. An empty table gives no rows.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.withColumns({"host": host, "path": path})
    url = F.concat("host", "path")
    tokens = [F.regexp_extract_all(x, F.lit(TOKEN), F.lit(0)) for x in (url, F.lower(url))]
    wanted = {t for r in [*rules, *general] for t in r.tokens()}
    # At most one row for each token of the rules.
    counts = {r.token: r["count"] for r in parts.select(F.explode(F.array_union(*tokens)).alias("token"))
              .join(F.broadcast(small_table(pages.sparkSession, [[t] for t in sorted(wanted)], "token string")),
                    "token").groupBy("token").count().collect()} if wanted else {}
    own, others = RuleSet(rules, counts), RuleSet(general, counts)

    def decide(urls: pa.Array) -> pa.Array:
        out = []
        for url in urls.to_pylist():
            rule = own.best(url)
            decides = rule or others.best(url.lower())
            out.append({"rule": rule and rule.pattern, "verdict": decides.verdict if decides else default})
        return pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    judged = F.arrow_udf(decide, "rule string, verdict string").asNondeterministic()(url)
    return (parts.drop("rule", "verdict").withColumn("_judged", judged)
            .select("*", "_judged.*").drop("_judged"))
