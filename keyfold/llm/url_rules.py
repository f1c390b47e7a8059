"""Allow and block lists for web addresses: of all rules that fit an address, the longest decides."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.staging import Shared

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
ADDRESS = re.compile(r"([^/?#]*)([^?#]*)")
JUDGED = "host string, path string, rule string, verdict string"


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path without query; both empty if ``url`` has no ``://``."""
    host, path = ADDRESS.match((url or "").partition("://")[2]).groups()
    return host.translate(LOWER), path


class RuleTrie:
    """Rules like ``example.org/en/`` by reversed host labels, then path segments.

    The last segment of a rule is a beginning: ``example.org/en/1`` also fits
    ``/en/17``. A rule given as both allow and block counts as block.
    """

    def __init__(self, allow: Iterable[str], block: Iterable[str]):
        self.hosts: dict = {}
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                host, slash, path = rule.partition("/")
                if not host or not slash:
                    raise ValueError(f"a rule is a host, a slash and a path: {rule!r}")
                node = self.hosts
                for label in reversed(host.translate(LOWER).split(".")):
                    node = node.setdefault(label, {})
                *segments, beginning = path.split("/")
                node = node.setdefault("/", {})
                for segment in segments:
                    node = node.setdefault(segment + "/", {})
                node.setdefault("", {})[beginning] = (rule, verdict)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones that with the longer host."""
        if not path.startswith("/"):
            return None
        best, node = None, self.hosts
        segments = path[1:].split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get("/")
            for segment in segments:
                if below is None:
                    break
                for beginning, found in below.get("", {}).items():
                    if segment.startswith(beginning) and (best is None or len(found[0]) >= len(best[0])):
                        best = found
                below = below.get(segment + "/")
        return best


def judge_urls(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    A rule fits its host and all subdomains. ``rule`` is null and ``verdict`` is
    ``otherwise`` where no rule fits, as for null or malformed addresses. Repeated rows
    are judged each; other columns are ignored. The rules come as a list from the
    caller, so every task gets a copy of the trie.
    """
    trie = Shared(pages.sparkSession, RuleTrie(allow, block))

    def judge(urls: pd.Series) -> pd.DataFrame:
        parts = [host_and_path(url) for url in urls]
        found = [trie.value.longest(*part) or (None, otherwise) for part in parts]
        return pd.DataFrame([(*part, *own) for part, own in zip(parts, found, strict=True)], columns=["host", "path", "rule", "verdict"])

    judged = F.pandas_udf(judge, JUDGED)
    return pages.select(F.col(id_col), judged(F.col(url_col)).alias("judged")).select(id_col, "judged.*")
