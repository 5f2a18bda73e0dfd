"""URL rules looked up in a cascade of Bloom filters.

The first filter encodes the listed keys, the second the keys of the corpus
that pass it by mistake, the third the listed keys that pass the second, and so
on until no mistake is left.  For every key that occurs in the corpus the
cascade therefore answers exactly, from a few bits a listed key and with no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.text import ascii_lower, stored, text_of

# A cascade travels inside the query plan; 2**27 bits (16 MB) hold some six million keys.
MAX_BITS = 2**27


@dataclass(frozen=True)
class BloomFilter:
    """Bits of one level, as comma-separated 64-bit words, with its seed and number of hashes."""

    words: str
    bits: int
    hashes: int
    seed: int

    def may_contain(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_set(at: Column) -> Column:
            return F.getbit(F.get(words, F.floor(at / 64).cast("int")), at % 64) == 1

        return F.forall(_positions(key, self.bits, self.hashes, self.seed), is_set)


def _positions(key: Column, bits: int, hashes: int, seed: int) -> Column:
    first = F.pmod(F.xxhash64(F.lit(2 * seed), key), F.lit(bits))
    stride = F.pmod(F.xxhash64(F.lit(2 * seed + 1), key), F.lit(bits))
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: (first + i * stride) % bits)


def build_filter(keys: DataFrame, count: int, error_rate: float, seed: int) -> BloomFilter:
    """Encode the ``count`` rows of ``keys`` (column ``key``)."""
    hashes = max(1, math.ceil(-math.log2(error_rate)))
    bits = max(64, 64 * math.ceil(count * hashes / math.log(2) / 64))
    if bits > MAX_BITS:
        raise ValueError(f"{count} listed keys need {bits} bits; one filter may have {MAX_BITS}. Split the list.")
    at = keys.select(F.explode(_positions(F.col("key"), bits, hashes, seed)).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("set")
    )
    found = {r["word"]: r["set"] for r in words.collect()}  # at most bits / 64 rows
    return BloomFilter(",".join(str(found.get(i, 0)) for i in range(bits // 64)), bits, hashes, seed)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed.  Levels 0, 2, ... hold listed keys."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            answer = F.when(self.levels[depth].may_contain(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """A cascade exact for every key of ``universe``; both frames have one column ``key``.

    The first level's error rate leaves about as many mistakes as there are
    listed keys, however large the universe is; each later level halves them.
    An empty list gives a cascade that contains nothing.
    """
    encode = stored(listed.where("key is not null").distinct(), "listed-keys")
    count = encode.count()
    if not count:
        return BloomCascade(())
    distinct = universe.agg(F.approx_count_distinct("key")).first()[0]
    error_rate = min(0.5, count * math.sqrt(0.5) / max(distinct, 1))
    levels = [build_filter(encode, count, error_rate, 0)]
    mistakes = universe.where(levels[0].may_contain(F.col("key"))).distinct().join(encode, "key", "left_anti")
    while True:
        mistakes = stored(mistakes, "filter-mistakes")
        count = mistakes.count()
        if not count:
            return BloomCascade(tuple(levels))
        levels.append(build_filter(mistakes, count, 0.5, len(levels)))
        encode, mistakes = mistakes, encode.where(levels[-1].may_contain(F.col("key")))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (a host and the start of a path, like
    ``example.org/es/``) and ``verdict`` (allow or block).  A rule covers its
    host and all subdomains where the path starts with the rule's path.  The
    longest fitting rule decides; a rule listed both ways blocks.  Pages that
    no rule fits are allowed, with a null rule.

    The host is what follows the first ``://``, with A-Z lower-cased.  Null
    urls and those without ``://`` have an empty host and path and fit no rule.
    """
    split_rule = r"^([^/]*)(/.*)$"
    rules = rules.select(
        F.concat(ascii_lower(F.regexp_extract("rule", split_rule, 1)), F.regexp_extract("rule", split_rule, 2)).alias("key"),
        F.size(F.split(F.regexp_extract("rule", split_rule, 1), r"\.")).alias("labels"),
        F.length(F.regexp_extract("rule", split_rule, 2)).alias("path_length"),
        "verdict",
    ).where("path_length > 0")
    # Only prefixes shaped like some rule can fit: so many host labels, so many characters of path.
    shapes = sorted((r["labels"], r["path_length"]) for r in rules.select("labels", "path_length").distinct().collect())

    address, parts = text_of(pages[url]), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    judged = pages.select(
        pages[key].alias("page"),
        ascii_lower(F.regexp_extract(address, parts, 1)).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"),
    )
    labels = F.size(F.split("host", r"\."))
    fitting = [
        F.when(
            (labels >= n) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)),
        )
        for n, length in shapes
    ]
    candidates = F.array_compact(F.array(*fitting)) if fitting else F.array().cast("array<string>")
    universe = judged.select(F.explode(candidates).alias("key"))
    blocked = build_cascade(rules.where("verdict = 'block'").select("key"), universe)
    allowed = build_cascade(rules.where("verdict = 'allow'").select("key"), universe)

    matches = F.filter(candidates, lambda c: blocked.contains(c) | allowed.contains(c))
    longest = F.array_max(F.transform(matches, lambda c: F.struct(F.length(c).alias("length"), c.alias("rule"))))
    return judged.withColumn("rule", longest["rule"]).select(
        F.col("page").alias(key),
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )
