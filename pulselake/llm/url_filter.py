"""URL filters: host and path rules, then exact block-list membership through a Bloom filter cascade.

A Bloom filter alone blocks a few addresses that are not listed.  The corpus is
known in full, so those can be found and encoded in a second filter, the listed
addresses that this one wrongly clears in a third, and so on until a level errs
on none.  Walking the levels then answers exactly for every address of the
corpus, and a page is judged by a few bit tests, without joining the list.

The levels are built from distinct addresses only.  A level is dealt by key hash
over as many filters as keep each near ``MAX_FILTER_BITS`` bits, so lists of any
length are judged the same way.  Each filter is an array of 64-bit words, put together
by an aggregate; its size is bounded, and every executor holds all of them.  Keys are
SHA-256 digests of addresses: nobody can write two addresses that no level tells apart.

An address is host plus path, without query and fragment.  Rules go first: a rule
fits its host and all subdomains where the path starts with the rule's, and the
longest fitting rule decides.  Null URLs and those without ``://`` have an empty
host and path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.lineage import cut_lineage

BITS_PER_KEY = 10
HASHES = 5
MIN_FILTER_BITS = 1 << 10
MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash sign or the end; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def digest(address: Column) -> Column:
    return F.unhex(F.sha2(address, 256))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[F.when(fits(rule), F.struct(F.lit(rule.name).alias("rule"),
                                                                 F.lit(rule.verdict).alias("verdict")))
                                     for rule in longest_first])


class BloomCascade:
    """Exact membership of a fixed set among all keys of a known universe."""

    def __init__(self, keys: DataFrame, max_filter_bits: int = MAX_FILTER_BITS):
        """``keys`` has the digest of each key of the universe once, with a boolean ``listed``; it is read a few times per filter."""
        self._max_bits = max(max_filter_bits, MIN_FILTER_BITS)
        self._levels: list[list[DataFrame]] = []
        self._bits: list[int] = []
        encoded, other = keys.where("listed").select("key"), keys.where(~F.col("listed")).select("key")
        while count := encoded.count():
            self._add_level(encoded, count)
            encoded, other = other.where(self._hit(F.col("key"), len(self._levels) - 1)), encoded

    def _positions(self, key: Column, level: int) -> list[Column]:
        # The number goes first and seeds the key's hash, so digests that collide on one level part on another.
        return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(self._bits[level])) for i in range(HASHES)]

    @staticmethod
    def _part(key: Column, level: int, parts: int) -> Column:
        """Which of a level's filters has the key; the hash differs from those of the positions."""
        return F.pmod(F.xxhash64(F.lit(-1 - level), key), F.lit(parts))

    def _add_level(self, keys: DataFrame, count: int) -> None:
        level, parts = len(self._levels), -(-count * BITS_PER_KEY // self._max_bits)
        self._bits.append(64 * -(-count * BITS_PER_KEY // (64 * parts)))
        self._levels.append([self._filter(keys.where(self._part(F.col("key"), level, parts) == part) if parts > 1 else keys, level)
                             for part in range(parts)])

    def _filter(self, keys: DataFrame, level: int) -> DataFrame:
        """One row with the filter's words, put together by an aggregate."""
        positions = keys.select(F.explode(F.array(*self._positions(F.col("key"), level))).alias("at"))
        filled = positions.select(F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
        empty = keys.sparkSession.range(self._bits[level] // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        words = filled.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        return cut_lineage(words.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")))

    def _hit(self, key: Column, level: int) -> Column:
        def in_filter(words: Column) -> Column:
            return reduce(lambda a, b: a & b, [F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1
                                               for at in self._positions(key, level)])

        filters = self._levels[level]
        hit = in_filter(filters[-1].scalar())
        for part in reversed(range(len(filters) - 1)):
            hit = F.when(self._part(key, level, len(filters)) == part, in_filter(filters[part].scalar())).otherwise(hit)
        return hit

    def contains(self, key: Column) -> Column:
        """Whether the digest of a key of the universe is listed."""
        answer = F.lit(len(self._levels) % 2 == 1)
        for level in reversed(range(len(self._levels))):
            answer = F.when(self._hit(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[UrlRule, ...] = (), id_col: str = "page_id",
               url_col: str = "url", max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``, allow or block.

    ``listed`` holds blocked addresses in a column ``address``; repeats and nulls do not matter.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    universe = judged.select(digest(F.concat("host", "path")).alias("key"), F.lit(True).alias("found"), F.lit(False).alias("listed"))
    named = listed.where(F.col("address").isNotNull()).select(
        digest(F.col("address")).alias("key"), F.lit(False).alias("found"), F.lit(True).alias("listed"))
    keys = cut_lineage(universe.unionByName(named).groupBy("key")
                       .agg(F.max("found").alias("found"), F.max("listed").alias("listed"))
                       .where("found").select("key", "listed"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("digest", digest(F.concat("host", "path")))
    judged = judged.withColumn("blocked", BloomCascade(keys, max_filter_bits).contains(F.col("digest")))
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select(id_col, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
