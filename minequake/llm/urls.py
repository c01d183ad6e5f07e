"""URL rules and a block list, in built-in functions only.

A few rules on hosts and paths come first. All other URLs are looked up in a block list of any
size: a blocked Bloom filter, one 64-bit word per URL, lets nearly all unlisted URLs go without
a shuffle, and a hash join on the possible hits removes the filter's errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minequake.llm.bloom import FILTER_WORDS, mark_possible

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical_url(host: str | Column, path: str | Column) -> Column:
    """Host and path without slashes at the end, so that spellings of one address agree."""
    return F.regexp_replace(F.concat(host, path), "/+$", "")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``; keeps the row's columns and adds the five below.

    ``rules`` holds (verdict, address) pairs such as ("block", "net/es/"). A rule fits its host with all
    subdomains if the URL's path starts with the rule's; the longest one that fits decides. Any other URL is
    blocked if its canonical form is in column ``url`` of ``listed``, else allowed. Adds ``host``, ``path``,
    ``canonical``, ``rule`` (the address of the deciding rule, else null) and ``verdict``. Null and malformed
    URLs have an empty host and path and are allowed; empty entries of ``listed`` count as none.

    The filter has at most ``words`` rows of 16 bytes whatever the list's length; that bound makes it safe to
    broadcast. A list much longer than ``words`` only sends more URLs to the join.
    """
    new = ("host", "path", "canonical", "rule", "verdict")
    pages = (pages.drop(*new).withColumn("host", url_host("url")).withColumn("path", url_path("url"))
             .withColumn("canonical", canonical_url("host", "path")))
    rule = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for decision, address in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = address.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(address)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    pages = pages.withColumn("rule", rule).withColumn("verdict", verdict)

    listed = (listed.select(canonical_url(url_host("url"), url_path("url")).alias("__listed"))
              .where("__listed <> ''").distinct())
    open_pages = mark_possible(pages.where("rule is null"), "canonical", listed, "__possible", words)

    columns = pages.columns
    checked = (open_pages.where("__possible").join(listed, F.col("canonical") == F.col("__listed"), "left")
               .withColumn("verdict", F.when(F.col("__listed").isNotNull(), "block").otherwise("allow")))
    passed = open_pages.where("not __possible").withColumn("verdict", F.lit("allow"))
    return (pages.where("rule is not null").unionByName(passed.select(columns)).unionByName(checked.select(columns)))
