"""URL filtering against lists of canonical URLs, by a blocked Bloom filter and an exact join.

A listed URL is a host and the beginning of a path; it covers the host's subdomains and all longer
paths. A page's URL therefore has several keys that a list could hold. Keys that the Bloom filter
passes are joined to the list itself, which removes its false positives. Everything is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.sources.scratch import saved

ALLOW, BLOCK = "allow", "block"
#: Bits that a key sets, all in one 64-bit block.
PROBES = 4
#: The filter has about this many listed URLs in each block, and this many blocks at most (4 MB).
KEYS_PER_BLOCK, MAX_BLOCKS = 5, 1 << 18


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; NULL without one."""
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))


def host(url: Column) -> Column:
    """The host with A-Z in lower case, empty for NULL and for a URL without ``://``."""
    found = F.regexp_extract(after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The path up to a query or fragment, empty for NULL and for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bits_of(key: Column) -> Column:
    """The bits of a key in its block, from a second hash of the key."""
    seed = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    bits = one * 0
    for i in range(PROBES):
        at = F.shiftrightunsigned(seed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, at))
    return bits


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """The filter over ``key`` as rows (block, bits), and its number of blocks."""
    blocks = max(1, min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK))
    rows = keys.groupBy(block_of(F.col("key"), blocks).alias("block")).agg(F.bit_or(bits_of(F.col("key"))).alias("bits"))
    return rows, blocks


def listed_keys(parts: Column, lengths: Column) -> Column:
    """Every key under which a list could cover a URL: a suffix of its host and a prefix of its path.

    Suffixes begin at a label, prefixes have one of the ``lengths`` that listed paths have.
    """
    labels = F.split(parts.host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(parts.path)), lambda n: F.left(parts.path, n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    ``rules`` has host, path (empty or from ``/``) and verdict. The longest rule that covers a URL
    decides, of several equally long ones the last in the alphabet; of equal rules the verdict first by
    name does. URLs that no rule covers get
    ``default`` and a NULL rule. Rules with a NULL host or path cover nothing.
    """
    listed = saved(rules.filter("host IS NOT NULL AND path IS NOT NULL")
                   .groupBy(F.concat("host", "path").alias("key")).agg(
                       F.min("verdict").alias("listed_verdict"), F.min(F.length("path")).alias("path_length")), "url-rules")
    lengths = listed.agg(F.sort_array(F.collect_set("path_length"))).first()[0]
    judged = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    filter_rows, blocks = bloom_filter(listed)
    places = judged.select(F.struct("host", "path").alias("place")).distinct()
    keys = places.select("place", F.explode(listed_keys(F.col("place"), F.array(*map(F.lit, lengths)).cast("array<int>")))
                         .alias("key"))
    # The filter's size is bounded by MAX_BLOCKS, whatever the length of the list.
    possible = (keys.withColumn("block", block_of(F.col("key"), blocks))
                .join(F.broadcast(filter_rows), "block")
                .filter(F.col("bits").bitwiseAND(bits_of(F.col("key"))) == bits_of(F.col("key"))))
    rule = F.max_by(F.struct(F.col("key").alias("rule"), "listed_verdict"), F.struct(F.length("key"), "key"))
    found = (possible.join(listed, "key").groupBy("place").agg(rule.alias("_found"))
             .select(F.concat_ws("\n", "place.host", "place.path").alias("_place"), "_found"))
    return (judged.withColumn("_place", F.concat_ws("\n", "host", "path")).join(found, "_place", "left")
            .withColumns({"rule": F.col("_found.rule"),
                          "verdict": F.coalesce("_found.listed_verdict", F.lit(default))})
            .drop("_place", "_found"))
