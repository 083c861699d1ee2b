"""Judging URLs by given site rules and by rules mined from judged URLs.

A URL is described by a few tokens: its host and the host's endings, the first folder of
its path, its file ending and its parameters' names, together and one at a time.  FP-growth
finds the combinations that go with a verdict.  Rules below the least support or confidence are dropped, and so
are those that a shorter rule already covers.  An inverted index from token to rules
counts how many of a rule's tokens a URL has; a rule applies when it has them all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PARAMETER = "parameter="
VERDICT = "verdict="  # marks the items that stand for a verdict


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest fitting rule, written as host and path (``example.org/fr/``), or null.

    A rule fits its host and all hosts below it if the path starts with the rule's.
    """
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        own, slash, folder = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + folder)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting[1:], fitting[0])


def url_tokens(url: Column) -> Column:
    """Up to six tokens for the host, the path and all parameters' names together, and one for each name; each once."""
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    names = F.array_sort(F.array_distinct(F.transform(F.split(query, "&"), lambda pair: F.split_part(pair, F.lit("="), F.lit(1)))))
    names = F.coalesce(F.filter(names, lambda name: name != ""), F.array().cast("array<string>"))
    tokens = F.array(
        F.concat(F.lit("host="), host),
        F.concat(F.lit("site="), F.substring_index(host, ".", -2)),
        F.concat(F.lit("domain="), F.substring_index(host, ".", -1)),
        F.concat(F.lit("folder="), F.regexp_extract(path, r"^/([^/]+)/", 1)),
        F.concat(F.lit("ending="), F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        F.concat(F.lit("parameters="), F.array_join(names, "&")),
    )
    single = F.transform(names, lambda name: F.concat(F.lit(PARAMETER), name))
    return F.concat(F.array_distinct(F.filter(tokens, lambda token: ~token.endswith("="))), single)


class MinedRule(NamedTuple):
    tokens: frozenset[str]
    verdict: str
    confidence: float


def mine_rules(
    pages: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    support: float = 0.002,
    confidence: float = 0.9,
    judged: float = 0.5,
) -> list[MinedRule]:
    """Rules from all URLs, of which some have a verdict and the others a null.

    Of the judged URLs with a rule's tokens, ``confidence`` must share its verdict; and of all
    URLs with these tokens, ``judged`` must have one, so that a few don't speak for many.  The
    least support bounds the number of rules, so they can be collected.
    """
    own = F.concat(F.lit(VERDICT), F.coalesce(F.col(verdict), F.lit("")))
    urls = pages.where(F.col(url).isNotNull()).select(own.alias("own"), url_tokens(F.col(url)).alias("tokens"))
    n_urls = urls.count()
    named = F.filter("tokens", lambda token: token.startswith(PARAMETER))
    others = F.array_append(F.filter("tokens", lambda token: ~token.startswith(PARAMETER)), F.col("own"))
    # Each URL is one row without single names, and one row for each name: so no row is long, and none of its
    # combinations is counted twice for a URL.
    shares: dict[frozenset[str], dict[str, float]] = defaultdict(dict)
    for rows, n_rows, single in (
        (urls.select(others.alias("items")), n_urls, False),
        (urls.select(others.alias("items"), F.explode(named).alias("name")).select(F.array_append("items", F.col("name")).alias("items")), None, True),
    ):
        n_rows = rows.count() if n_rows is None else n_rows
        if not n_rows or support * n_urls > n_rows:
            continue
        model = FPGrowth(itemsCol="items", minSupport=support * n_urls / n_rows, minConfidence=0.01).fit(rows)
        last = F.col("consequent")[0]
        found = model.associationRules.where(last.startswith(VERDICT) & (last != VERDICT))
        found = found.where(F.exists("antecedent", lambda token: token.startswith(PARAMETER)) == single)
        for row in found.select("antecedent", last.alias("verdict"), "confidence").collect():
            shares[frozenset(row.antecedent)][row.verdict.removeprefix(VERDICT)] = row.confidence
    kept: list[MinedRule] = []
    for tokens, share in sorted(shares.items(), key=lambda rule: (len(rule[0]), sorted(rule[0]))):
        known, best = sum(share.values()), max(share, key=lambda verdict: (share[verdict], verdict))
        if known < judged or share[best] < confidence * known:
            continue
        if not any(rule.verdict == best and rule.tokens <= tokens for rule in kept):
            kept.append(MinedRule(tokens, best, share[best] / known))
    return kept


class RuleIndex:
    """Which rules hold each token, to find those a URL satisfies without trying them all."""

    def __init__(self, rules: Sequence[MinedRule]):
        self.rules, self.holding = rules, defaultdict(list)
        for number, rule in enumerate(rules):
            for token in rule.tokens:
                self.holding[token].append(number)

    def verdict(self, tokens: Sequence[str]) -> str | None:
        """That of the most confident satisfied rule; of equal ones, the longer, then ``block``."""
        held = Counter(number for token in tokens for number in self.holding.get(token, ()))
        satisfied = [self.rules[number] for number, n in held.items() if n == len(self.rules[number].tokens)]
        best = max(satisfied, key=lambda rule: (rule.confidence, len(rule.tokens), rule.verdict), default=None)
        return best and best.verdict


def mined_verdict(url: Column, rules: Sequence[MinedRule]) -> Column:
    """The mined rules' verdict on each URL, or null where none applies or the URL is null."""
    index = RuleIndex(rules)

    @F.pandas_udf("string")
    def judge(tokens: pd.Series) -> pd.Series:
        return pd.Series([None if own is None else index.verdict(own) for own in tokens], dtype=object)

    return judge(url_tokens(url))
