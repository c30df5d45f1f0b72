"""Allow and block rules for URLs, looked up in a trie."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_RULES = 500_000
"""Rules in one trie, about 400 bytes each in a task; more rules make more tries."""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in small ASCII letters; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    The last segment of a rule's path may be the beginning of a URL's segment.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, begun = path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            ends = node.setdefault("ends", {})
            node.setdefault("sizes", set()).add(len(begun))
            # Of an allow and a block rule for the same place, the block rule holds.
            if ends.get(begun, (None, "allow"))[1] != "block":
                ends[begun] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """The rule with most host labels, then the longest path: ``(labels, length, rule, verdict)``."""
        best, node, labels = None, self.root, 0
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            labels += 1
            best = self._on_path(node, path, labels) or best
        return best

    @staticmethod
    def _on_path(node: dict, path: str, labels: int):
        best, length = None, 0
        for segment in path.split("/"):
            for size in sorted(node.get("sizes", ())):
                if size <= len(segment) and segment[:size] in node["ends"]:
                    best = (labels, length + size, *node["ends"][segment[:size]])
            node = node.get(("path", segment))
            if node is None:
                break
            length += len(segment) + 1
        return best


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    url_column: str = "url",
    default: str = "allow",
    block_rules: int = BLOCK_RULES,
) -> DataFrame:
    """The pages with ``host, path, rule, verdict``.

    ``rules`` are ``(verdict, host, path)`` with the verdict ``allow`` or
    ``block``.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's.  The rule with most host labels wins, then the one
    with the longest path, then ``block``.  Where none fits, ``rule`` is null
    and ``default`` holds; that includes null URLs and those without ``://``.
    """
    context = pages.sparkSession.sparkContext
    rows, found = iter(rules), []
    while chunk := list(islice(rows, block_rules)):
        found.append(_lookup(context.broadcast(RuleTrie(chunk))))
    url = F.col(f"`{url_column}`").cast("string")
    out = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    if not found:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    best = [f(F.col("host"), F.col("path")) for f in found]
    out = out.withColumn("rule", best[0] if len(best) == 1 else F.array_max(F.array(*best)))
    return out.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})


def _lookup(trie):
    @F.arrow_udf("struct<labels:int, length:int, verdict:string, rule:string>")
    def lookup(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        find = trie.value.find
        found = [find(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        kind = pa.struct([("labels", pa.int32()), ("length", pa.int32()), ("verdict", pa.string()), ("rule", pa.string())])
        return pa.array(
            [f and {"labels": f[0], "length": f[1], "verdict": f[3], "rule": f[2]} for f in found], kind
        )

    return lookup
