"""Perplexity from a hierarchical Pitman-Yor model of words.

Each context, the word before, is a restaurant whose customers are the words
that followed it.  Its tables are the customers of one parent restaurant that
all contexts share, whose own parent knows every word equally.  Gibbs sweeps
seat every word's customers anew, given how many tables the restaurants have,
and seats and the parent's probabilities are averaged over sweeps.

A pair of context and word seen once always takes one table, so only the others
are seated.  Restaurants and seats are tables with a row per word and per pair,
so neither the corpus nor its vocabulary has to fit one machine.  To score texts,
common words and pairs, whose number is bounded, are sent to all tasks, and the
others are joined.

A text's score is a sum over its words and pairs.  Every word of a text is also
the context of the next one, so what a word adds as a context and as a word is
one number, and a seen pair adds what it is likelier than its two words tell.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyweave.llm.near_dedup import BASE, mixed, text_groups, word_hashes
from tallyweave.llm.text import stored, stored_for_now, text_of
from tallyweave.llm.workers import bound_batches, ship_package

STRENGTH = 1.0
END = 0
# A word or pair is common if it makes up one in so many tokens or more, and has been seen so many times.
COMMON_SHARE, COMMON_COUNT = 2**22, 6
# Parts of a context's words that are counted apart, so that a frequent context is not left to one task.
PARTS = 4
# Groups of texts whose pairs are ordered together, and the bits in which their order follows the word.
GROUPS_SORTED, LAST_BITS = 8, np.int64(2**22 - 1)
# Rare pairs are looked up in turns, each for a range of the contexts' hashes, to need less room at a time.
TURNS = [(first, first + 2**62 - 1) for first in range(-(2**63), 2**63, 2**62)]


def token_pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token, in the texts' order, the hashes of the word before and of the word, and its text's number.

    Every text ends with one end token, which is also what a text's first word follows.
    """
    words, owner, _ = word_hashes(texts)
    words = np.concatenate([words, np.full(len(texts), END, np.uint64)]).view(np.int64)
    owner = np.concatenate([owner, np.arange(len(texts))])
    order = np.argsort(owner, kind="stable")
    words = words[order]
    return np.concatenate([[END], words[:-1]]), words, owner[order]


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each pair of context and word."""
    return mixed((contexts.view(np.uint64) * BASE) ^ mixed(words.view(np.uint64))).view(np.int64)


def _pair_key(context: str, word: str) -> Column:
    @pandas_udf("long")
    def key(contexts: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(pair_keys(contexts.to_numpy(np.int64), words.to_numpy(np.int64)))

    return key(context, word)


def _pairs_by_context(batches):
    """The words that follow each context, one for every time, in lists for each part of a context."""
    for batch in batches:
        pairs = [token_pairs(group)[:2] for group in text_groups(batch.column("text").to_pylist())]
        for some in range(0, len(pairs), GROUPS_SORTED):
            contexts, words = (np.concatenate(side) for side in zip(*pairs[some : some + GROUPS_SORTED]))
            # Ordered by the first bits of the context, then by the last ones of the word, which tell its part.
            order = np.argsort((contexts & ~LAST_BITS) | ((words % PARTS) << 20) | ((words >> 2) & (LAST_BITS >> 2)))
            contexts, words = contexts[order], words[order]
            part = words % PARTS
            new = (contexts[1:] != contexts[:-1]) | (part[1:] != part[:-1])
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            lists = pa.ListArray.from_arrays(np.append(starts, len(words)).astype(np.int32), words)
            for rows in range(0, len(starts), 2**16):
                slice_ = slice(rows, rows + 2**16)
                yield pa.record_batch(
                    [pa.array(contexts[starts[slice_]]), pa.array(part[starts[slice_]]), lists[slice_]], ["context", "part", "words"]
                )


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, where ``opening`` is the weight of a new table.

    The first customer opens a table.  The others come in blocks of an eighth of
    those seated, so that a dish of a billion customers takes some 170 draws.
    """
    tables, seated = np.minimum(customers, 1), np.ones(len(customers), np.int64)
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        block = np.minimum(np.maximum(seated[waiting] // 8, 1), customers[waiting] - seated[waiting])
        old = seated[waiting] - discount * tables[waiting]
        tables[waiting] += draw.binomial(block, opening[waiting] / (opening[waiting] + old))
        seated[waiting] += block
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def _seats(sweep: int, discount: float, customers: str, opening: Column) -> Column:
    """The tables that each row's customers take, drawn anew."""

    @pandas_udf("long")
    def draw_seats(words: pd.Series, customers: pd.Series, opening: pd.Series) -> pd.Series:
        draw = np.random.default_rng([sweep, *(words.iloc[:1].to_numpy() & (2**63 - 1))])
        return pd.Series(seat(customers.to_numpy(np.int64), opening.to_numpy(), discount, draw))

    return draw_seats("word", customers, opening)


def _discount(ones: int, twos: int) -> float:
    """The usual estimate from how many dishes have one and two customers, kept inside (0, 1)."""
    return min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)


def _with_values(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Each pair with its context's ``opening`` and its word's ``chance``."""
    contexts = words.select(F.col("word").alias("context"), "opening")
    return pairs.join(contexts, "context").join(words.select("word", "chance"), "word")


def _word_sums(pairs: DataFrame, ending: dict[str, Column], starting: dict[str, Column]) -> DataFrame:
    """Per word, the sums of ``ending`` over the pairs that end with it and of ``starting`` over those that start with it."""
    names = [*ending, *starting]
    side = lambda word, sums: F.struct(F.col(word).alias("word"), *[sums.get(n, F.lit(0)).cast("long").alias(n) for n in names])
    both = pairs.select(F.inline(F.array(side("word", ending), side("context", starting))))
    return both.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])


def _common(tokens: int) -> Column:
    return (F.col("count") >= COMMON_COUNT) & (F.col("count") >= F.lit(tokens / COMMON_SHARE))


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ordered ``keys``, and the places of these."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    # Ordered searches stay near one another in memory.
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    found = keys[places] == wanted
    return found, places[found]


@dataclass(frozen=True)
class WordModel:
    """What words and pairs add to a text's log10 probability.

    ``pairs`` has each seen pair (``context, word, count``) and its customers
    less the discount of their tables (``own``), ``vocabulary`` each word's
    ``count``, its ``chance`` in the parent restaurant and, as a context, the
    weight ``opening`` of a new table.  ``unknown`` is the chance of a word never seen.
    """

    pairs: DataFrame
    vocabulary: DataFrame
    unknown: float
    tokens: int
    words: int

    def _word_gains(self) -> DataFrame:
        """``key, gain, base`` and ``common`` of each word, as a context and as a word together."""
        back_off = F.col("opening") / (STRENGTH + F.col("count"))
        base = F.log10((F.col("count") + 0.5) / self._places())
        return self.vocabulary.select(F.col("word").alias("key"), F.log10(back_off * F.col("chance")).alias("gain"), base.alias("base"), "common")

    def _pair_gains(self, pairs: DataFrame) -> DataFrame:
        """``key, gain``: how much likelier a pair is than its context and word alone make it."""
        gain = F.log10(1 + F.col("own") / (F.col("opening") * F.col("chance")))
        return _with_values(pairs, self.vocabulary).select(_pair_key("context", "word").alias("key"), gain.alias("gain"))

    def _places(self) -> float:
        return self.tokens + 0.5 * (self.words + 1)

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: key, ``n_tokens``, ``n_known``, ``score`` and ``base_score``.

        Scores are log10 probabilities of the whole text, the base score that of
        words drawn alone by their smoothed counts.  Null and empty texts consist
        of their end.
        """
        common = _common(self.tokens)
        tables = (self._word_gains().where("common").drop("common"), self._pair_gains(self.pairs.where(common)))
        ordered = [t.toArrow().sort_by("key") for t in tables]
        sent = docs.sparkSession.sparkContext.broadcast([[c.to_numpy() for c in t.columns] for t in ordered])

        @pandas_udf("n_tokens long, n_known long, score double, base_score double, rare array<array<long>>")
        def add_up(texts: pd.Series) -> pd.DataFrame:
            (word_keys, word_gains, bases), (keys, gains) = sent.value
            frames = []
            for group in text_groups(texts):
                contexts, words, owner = token_pairs(group)
                total = lambda own, values=None: np.bincount(own, values, len(group))
                pairs = pair_keys(contexts, words)
                known, at = _look_up(word_keys, words)
                seen, pair_at = _look_up(keys, pairs)
                # Rare pairs by turn, then rare words.
                turns = [~seen & (contexts >= first) & (contexts <= last) for first, last in TURNS]
                rare = [
                    np.split(values[chosen], np.cumsum(total(owner[chosen]))[:-1])
                    for values, chosen in [*((pairs, turn) for turn in turns), (words, ~known)]
                ]
                frames.append(pd.DataFrame({
                    "n_tokens": total(owner), "n_known": total(owner[known]),
                    "score": total(owner[known], word_gains[at]) + total(owner[seen], gains[pair_at]),
                    "base_score": total(owner[known], bases[at]), "rare": list(zip(*rare)),
                }))
            return pd.concat(frames)

        each = docs.select(docs[key].alias("id"), F.monotonically_increasing_id().alias("row"), add_up(text_of(docs[text])).alias("sums"))
        each = stored(each.select("id", "row", "sums.*"), "texts")
        wanted = lambda turn: each.select("row", F.explode(F.get("rare", F.lit(turn))).alias("key"))
        found = [stored(wanted(len(TURNS)).join(self._word_gains().where("not common"), "key").groupBy("row").agg(
            F.count("*").alias("known"), F.sum("gain").alias("gain"), F.sum("base").alias("base")
        ), "rare-words")]
        for turn, (first, last) in enumerate(TURNS):
            pairs = self._pair_gains(self.pairs.where(~common & F.col("context").between(first, last)))
            sums = wanted(turn).join(pairs, "key").groupBy("row").agg(F.sum("gain").alias("gain"))
            found.append(stored(sums.select("row", F.lit(0).cast("long").alias("known"), "gain", F.lit(0.0).alias("base")), f"rare-pairs-{turn}"))
        more = reduce(DataFrame.unionByName, found).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "gain", "base")])
        plus = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
        n_known = plus("n_known", "known")
        new = F.col("n_tokens") - n_known
        return each.join(more, "row", "left").select(
            F.col("id").alias(key), "n_tokens", n_known.alias("n_known"),
            (plus("score", "gain") + new * float(np.log10(self.unknown))).alias("score"),
            (plus("base_score", "base") + new * float(np.log10(0.5 / self._places()))).alias("base_score"),
        )


def fit_word_model(docs: DataFrame, sweeps: int = 3, text: str = "text") -> WordModel:
    """Learn from all of ``docs``; seats are averaged over the sweeps after the first.

    Null and empty texts teach how often a text ends at once.  Without any
    documents all words are equally unknown.
    """
    ship_package(docs.sparkSession.sparkContext)
    bound_batches(docs.sparkSession)
    # Pairs of one context stay together, which lets them be sent and stored in little room.
    followers = docs.select(text_of(docs[text]).alias("text")).mapInArrow(_pairs_by_context, "context long, part long, words array<long>")
    followers = followers.repartition("context", "part").select("context", "part", F.explode("words").alias("word"))
    counted = followers.groupBy("context", "part", "word").agg(F.count("*").alias("count")).drop("part")
    pairs = stored(counted.sortWithinPartitions("context"), "pairs")
    one, once = F.lit(1), F.col("count") == 1
    ending = {"count": F.col("count"), "sent": one, "sent_once": once, "twice": F.col("count") == 2}
    sums = _word_sums(pairs, ending, {"tables": one, "once": once})

    with ExitStack() as passing:
        vocabulary = passing.enter_context(stored_for_now(sums, "words"))
        few = [F.count_if(F.col("sent") == n) for n in (1, 2)]
        words, tokens, *shared = vocabulary.agg(F.count("*"), F.sum("count"), F.sum("once"), F.sum("twice"), *few).first()
        discount, parent_discount, tokens = _discount(*(n or 0 for n in shared[:2])), _discount(*shared[2:]), tokens or 0

        def parent(vocabulary: DataFrame, sweep: int, taken: int, keep: float) -> tuple[DataFrame, float, int]:
            """The vocabulary with each word's chance in the parent restaurant, that of an unknown word, and the tables taken there."""
            fresh = F.lit((STRENGTH + parent_discount * taken) / (words + 1))
            seated = passing.enter_context(stored_for_now(vocabulary.withColumn("top", _seats(sweep, parent_discount, "sent", fresh)), f"parent-{sweep}"))
            customers, taken = (n or 0 for n in seated.agg(F.sum("sent"), F.sum("top")).first())
            new, whole = (STRENGTH + parent_discount * taken) / (words + 1), STRENGTH + customers
            chance = (F.col("sent") - parent_discount * F.col("top") + new) / whole
            opening = STRENGTH + discount * F.col("tables")
            seated = seated.select("word", "count", "sent_once", "once", "common", "mean_chance", "mean_opening", chance.alias("chance"), opening.alias("opening"))
            for mean in ("chance", "opening"):
                seated = seated.withColumn(f"mean_{mean}", F.col(f"mean_{mean}") + keep * F.col(mean))
            return seated, new / whole, taken

        zero = F.lit(0.0)
        start = vocabulary.withColumns({"common": _common(tokens), "mean_chance": zero, "mean_opening": zero})
        vocabulary, _, taken = parent(start, 0, words, 0.0)
        state = pairs.where("count > 1").withColumn("mean", zero)
        unknown = 0.0
        for sweep in range(1, sweeps + 1):
            keep = 1.0 / max(sweeps - 1, 1) if sweep > 1 or sweeps == 1 else 0.0
            placed = _with_values(state, vocabulary)
            drawn = placed.select("context", "word", "count", "mean", _seats(sweep, discount, "count", F.col("opening") * F.col("chance")).alias("tables"))
            drawn = drawn.withColumn("mean", F.col("mean") + keep * F.col("tables"))
            seats = stored(drawn, "seats") if sweep == sweeps else passing.enter_context(stored_for_now(drawn, f"seats-{sweep}"))
            sums = _word_sums(seats, {"sent": F.col("tables")}, {"tables": F.col("tables")})
            seated = vocabulary.drop("chance", "opening").join(sums, "word", "left")
            for column, alone in (("sent", "sent_once"), ("tables", "once")):
                seated = seated.withColumn(column, F.coalesce(column, F.lit(0)) + F.col(alone))
            vocabulary, new, taken = parent(seated, sweep, taken, keep)
            unknown += keep * new
            state = seats.drop("tables")
        vocabulary = stored(vocabulary.select("word", "count", "common", F.col("mean_chance").alias("chance"), F.col("mean_opening").alias("opening")), "vocabulary")

    seen = pairs.where("count = 1").withColumn("mean", F.lit(1.0)).unionByName(state)
    own = F.greatest(F.col("count") - discount * F.col("mean"), F.lit(0.0))
    return WordModel(seen.select("context", "word", "count", own.alias("own")), vocabulary, unknown, tokens, words)
