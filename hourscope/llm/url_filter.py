"""Allow and block lists for URLs, matched with a trie.

Rules name a host and a path prefix.  A rule fits its host and every subdomain
when the URL's path starts with the rule's path.  Among the rules that fit, the
one with the longest host wins, then the one with the longest path, so an
allowed section can be carved out of a blocked domain and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourscope.session import ship_library

#: Rules are broadcast to every task; longer lists must be split by the caller.
MAX_RULES = 2_000_000


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules under their reversed host labels, then under their whole path segments.

    The last piece of a rule's path may end inside a segment, so each path node
    keeps these pieces and compares them with the start of the URL's next segment.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault("labels", {}).setdefault(label, {})
            *whole, piece = rule.path.split("/")
            node = node.setdefault("paths", {})
            for segment in whole:
                node = node.setdefault("segments", {}).setdefault(segment, {})
            pieces = node.setdefault("pieces", {})
            # Of two verdicts for the same host and path, blocking is the safe one.
            if piece not in pieces or rule.verdict == "block":
                pieces[piece] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, found = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            if "paths" in node:
                found = self._longest_path(node["paths"], segments) or found
        return found

    @staticmethod
    def _longest_path(node: dict, segments: list[str]) -> Rule | None:
        found = None
        for segment in segments:
            fitting = [p for p in node.get("pieces", ()) if segment.startswith(p)]
            if fitting:
                found = node["pieces"][max(fitting, key=len)]
            node = node.get("segments", {}).get(segment)
            if node is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rule`` is the winning rule as ``host/path``, null when none fits; then
    the verdict is ``default``.  A null URL or one without ``://`` has an
    empty host and path.  Columns of ``pages`` with these four names are
    replaced.  More than ``MAX_RULES`` rules raise ``ValueError``.
    """
    rules = [Rule(*r) for r in rules]
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast at once")
    ship_library(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = RuleTrie(shared.value)
        for hosts, paths in batches:
            found = [trie.match(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({
                "rule": pd.Series([r and r.host + r.path for r in found], dtype=object),
                "verdict": pd.Series([r.verdict if r else default for r in found], dtype=object),
            })

    url = F.col(url_col)
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.select(*parts.columns, "_judged.rule", "_judged.verdict")
