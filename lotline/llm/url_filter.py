"""URL filters: judge pages by a list of canonical URL prefixes, with DataFrame functions only.

A listed rule is a host and the start of a path, such as `example.org/es/`. It fits its host and all subdomains. Every
page URL has a few keys under which a fitting rule could be listed. A blocked Bloom filter of the list passes the
possible hits on to an exact hash join, which removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part between the first `://` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _block(key: str, blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {blocks})")


def _bits(key: str) -> Column:
    """Four bits within a key's block, picked by four parts of a second hash."""
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(xxhash64({key}, 1), {6 * i}) & 63 as int))"
                             for i in range(4)))


def judge_urls(pages: DataFrame, rules: DataFrame, blocks: int = 1 << 16) -> DataFrame:
    """`page_id, host, path, rule, verdict` for every page.

    `rules` has `rule` (host and path start) and `verdict`. The longest fitting rule decides; a URL that none fits is
    allowed, and so is a null URL or one without `://`, whose host and path are empty. Of rules listed twice, the
    smaller verdict counts. The broadcast filter has at most `blocks` rows of two longs, however long the list is: a
    list too long for it lets more URLs through to the join, but the result stays exact.
    """
    listed = (rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
              .withColumn("path_chars", F.length("rule") - F.length(F.substring_index("rule", "/", 1))))
    lengths = sorted(row[0] for row in listed.select("path_chars").distinct().collect())  # no more than a URL is long
    most = listed.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).first()[0] or 1
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    # No host with more labels than any listed one can be listed.
    hosts = F.transform(F.sequence(F.greatest(F.size(labels) - F.lit(most - 1), F.lit(1)), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths] or [F.lit(None).cast("int")]),
                      lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    filter_blocks = (listed.select(_block("rule", blocks).alias("block"), _bits("rule").alias("bits"))
                     .groupBy("block").agg(F.expr("bit_or(bits)").alias("listed_bits")))
    possible = (judged.where("host != ''").select("host", "path").distinct()
                .withColumn("key", F.explode(keys))
                .withColumns({"block": _block("key", blocks), "bits": _bits("key")})
                .join(F.broadcast(filter_blocks), "block").where("listed_bits & bits = bits"))
    decided = (possible.join(listed, F.col("key") == F.col("rule"))
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("chars"), "rule", "verdict")).alias("best")))
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
