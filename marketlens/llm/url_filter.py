"""URL filter: explicit rules, then a list of unwanted URLs behind a blocked Bloom filter.

The filter has a fixed number of blocks of 256 bits. A listed URL sets eight bits in one block, so
a look-up reads one row of a small table that every executor holds. URLs that may be listed, and
only those, go on to an exact join with the list, which removes the false hits. A longer list
fills the filter and sends more URLs to the join; the result is exact at any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^16 blocks of 4 longs: 2 MB to broadcast, whatever the list holds.
BLOCKS = 1 << 16
WORDS = 4


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else ''."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; '' without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical(url: Column) -> Column:
    """One spelling for URLs that name the same page; NULL without `://`.

    Without scheme, user, default port, `www.`, fragment, tracking parameters and a final slash
    or `.html`; other parameters are sorted.
    """
    name = F.regexp_replace(F.regexp_replace(host(url), r"^.*@|:(80|443)$", ""), r"^www\.", "")
    query = F.regexp_extract(url, r"(?s)^[^#?]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)") & (p != "")))
    out = F.concat(name, F.regexp_replace(path(url), r"(\.html?|/+)$", ""),
                   F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(F.instr(url, "://") > 0, out)


def _bits(url: Column) -> dict[str, Column]:
    """Block and one mask of two bits per word of the block."""
    h, bits = F.xxhash64(url), F.xxhash64(url, F.lit(1))
    one = F.lit(1).cast("long")

    def mask(k: int) -> Column:
        places = [F.shiftrightunsigned(bits, 12 * k + 6 * j).bitwiseAND(F.lit(63)).cast("int") for j in range(2)]
        return F.call_function("shiftleft", one, places[0]).bitwiseOR(F.call_function("shiftleft", one, places[1]))

    return {"_block": F.pmod(h, F.lit(BLOCKS)).cast("int")} | {f"_mask{k}": mask(k) for k in range(WORDS)}


def bloom_filter(listed: DataFrame, url: str = "url") -> DataFrame:
    """(_filled, _word0..3): the blocks in which a listed URL sets bits; at most BLOCKS rows."""
    keys = _bits(F.col(url))
    return (listed.select(*[c.alias(n) for n, c in keys.items()])
            .groupBy(F.col("_block").alias("_filled"))
            .agg(*[F.bit_or(f"_mask{k}").alias(f"_word{k}") for k in range(WORDS)]))


def matching_rule(host_of: Column, path_of: Column, rules: list[tuple[str, str, str]]) -> Column:
    """{verdict, rule} of the longest rule that fits, else NULL.

    A rule (verdict, host, path) fits its host and all subdomains, if the path starts with its path.
    """
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, h, p in reversed(longest):
        fits = ((host_of == h) | host_of.endswith("." + h)) & path_of.startswith(p)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """All columns of `pages`, with host, path, canonical_url, rule, listed and verdict.

    A fitting rule decides; otherwise a URL is blocked if its canonical form is in `listed`
    (canonical URLs in a column `url`, repeats and NULLs allowed) and allowed if not. NULL URLs and
    those without `://` have an empty host and path and are allowed, if no rule fits. Columns of
    `pages` that are named like the added ones are replaced.
    """
    added = ["host", "path", "canonical_url", "rule", "listed", "verdict"]
    link = F.col(url)
    seen = pages.select(*[c for c in pages.columns if c not in added], host(link).alias("host"), path(link).alias("path"),
                        canonical(link).alias("canonical_url"))
    keys = _bits(F.col("canonical_url"))
    words = F.broadcast(bloom_filter(listed.where("url is not null")))  # at most BLOCKS rows
    probed = (seen.withColumns(keys).join(words, F.col("_block") == F.col("_filled"), "left"))
    hit = F.col("canonical_url").isNotNull() & F.col("_filled").isNotNull()
    for k in range(WORDS):
        hit &= F.col(f"_word{k}").bitwiseAND(F.col(f"_mask{k}")) == F.col(f"_mask{k}")
    probed = probed.withColumn("_maybe", F.coalesce(hit, F.lit(False))).select(*seen.columns, "_maybe")
    # The list is made distinct by URL but joined on URL and hash. Spark then deals out both
    # sides for the join, and adaptive execution can split a URL that very many pages share.
    exact = (listed.where("url is not null").groupBy(F.col("url").alias("_url")).agg(F.max(F.xxhash64("url")).alias("_hash")))
    sure = probed.where("not _maybe").withColumn("listed", F.lit(False))
    checked = (probed.where("_maybe").withColumn("_own", F.xxhash64("canonical_url"))
               .join(exact, (F.col("canonical_url") == F.col("_url")) & (F.col("_own") == F.col("_hash")), "left")
               .withColumn("listed", F.col("_url").isNotNull()).drop("_own", "_url", "_hash"))
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    return (sure.unionByName(checked).drop("_maybe").withColumn("_rule", ruled)
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")))
            .drop("_rule"))
