"""URL rules whose decisions hold for all addresses of a page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallrisk.functions.joins import join_small
from stallrisk.llm.components import connected_components
from stallrisk.llm.urls import host, path, plain_url, resolved, unescaped
from stallrisk.session import cut_lineage

#: (verdict, host, path): a rule fits its host and all subdomains, and paths that start so.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'>\s]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'>\s]+)"""


def page_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between addresses of one page: from a page's URL to the canonical address
    that it names and to where it sends readers on, and from all of these to their plain forms."""
    named = F.array(*[F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH)])
    targets = (pages.select("url", F.explode(named).alias("link")).where("link <> ''")
               .select(F.col("url").alias("a"), resolved(unescaped(F.col("link")), F.col("url")).alias("b")))
    plain = lambda urls, c: urls.select(F.col(c).alias("a"), plain_url(F.col(c)).alias("b"))
    return plain(pages, "url").union(targets).union(plain(targets, "b")).where("a IS NOT NULL AND b <> ''")


def _rule(url_host: Column, url_path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; allow wins a tie."""
    found = [F.when(((url_host == h) | url_host.endswith("." + h)) & url_path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))]
    return F.coalesce(*found)


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, the ``rule`` that fits, ``verdict`` and ``alias_verdict``.

    Addresses that ``links`` (a, b) connect are one page, be they in ``pages`` or not. If no rule fits an address, a
    decision for another address of its page holds: allow if any allows it, else block if
    any blocks it, else allow. A rule's own verdict always stands. Null URLs and those
    without :// have an empty host and path, and no rule. Repeated rows are judged alike.
    """
    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = rows.withColumn("found", _rule(F.col("host"), F.col("path"), rules))
    groups = cut_lineage(connected_components(links))
    listed = judged.select("url").where("url IS NOT NULL").distinct()
    # Addresses that are only linked to decide too. Only groups with both decided addresses
    # and open pages have anything to pass on.
    passed = (groups.withColumn("found", _rule(host(F.col("node")), path(F.col("node")), rules))
              .join(listed, F.col("node") == listed.url, "left").groupBy("component")
              .agg(F.bool_or(F.coalesce(F.col("found.verdict") == "allow", F.lit(False))).alias("allowed"),
                   F.bool_or(F.coalesce(F.col("found.verdict") == "block", F.lit(False))).alias("blocked"),
                   F.bool_or(F.col("found").isNull() & F.col("url").isNotNull()).alias("open"))
              .where("open AND (allowed OR blocked)")
              .select("component", F.when(F.col("allowed"), "allow").otherwise("block").alias("alias_verdict")))
    of_url = cut_lineage(groups.join(passed, "component").select(F.col("node").alias("url"), "alias_verdict"))
    return join_small(judged, of_url, ["url"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"), "alias_verdict")
