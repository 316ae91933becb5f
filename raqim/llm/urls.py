"""URL filter: host rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# One strict term rejects a page; soft ones do so together.
STRICT = ("casino", "porn", "spam", "viagra", "xxx")
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "deal", "free", "loan", "pills", "poker", "track", "win")

# Verdict, host and path; a rule holds for subdomains and longer paths too.
Rule = tuple[str, str, str]


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Occurrences of strict terms and number of distinct soft terms in ``url``
    that stand alone, with no letter or digit on either side."""
    text = (url or "").lower()
    hard, mild = 0, set()
    for last, (term, is_strict) in _automaton(strict, soft).iter(text):
        first = last - len(term) + 1
        if text[first - 1 : first].isalnum() or text[last + 1 : last + 2].isalnum():
            continue
        if is_strict:
            hard += 1
        else:
            mild.add(term)
    return hard, len(mild)


def _matching_rule(rules: Sequence[Rule], value: int | None) -> Column:
    """The longest rule that fits ``host`` and ``path``: its text, or its part
    number ``value``; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        host, path = rule[1:]
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(host + path if value is None else rule[value])).otherwise(found)
    return found


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT, most_soft: int = 1
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``: ``page_id, host, path, rule,
    verdict`` ("allow" or "block"), ``n_strict`` and ``n_soft``.

    The longest of ``rules`` that fits decides.  Where none does, a page is
    blocked for one term of ``strict`` or more than ``most_soft`` different ones
    of ``soft``.  A null URL, or one without "://", has an empty host and path,
    which no rule fits; a null one is allowed.  Repeated rows are judged one by
    one and other columns are ignored.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("n_strict int, n_soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits(url, strict, soft) for url in urls], columns=["n_strict", "n_soft"])

    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    split = pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"), hits("url").alias("hits"))
    by_terms = F.when((F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") > most_soft), "block").otherwise("allow")
    return split.select(
        "page_id",
        "host",
        "path",
        _matching_rule(rules, None).alias("rule"),
        F.coalesce(_matching_rule(rules, 0), by_terms).alias("verdict"),
        "hits.n_strict",
        "hits.n_soft",
    )
