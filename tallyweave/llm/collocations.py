"""Phrases of two to four words that stand together more often than apart.

Every place of a text where a phrase may begin is a pointer to the suffix that
starts there.  Workers sort the pointers of a block of text one word deeper at a
time: pointers with equal words form a partition, whose size is the phrase's
count, and only partitions that can still be frequent are sorted further.

Which ones can is known from earlier passes that count phrases, short ones first,
in a table of ``2**TABLE_BITS`` hashed places, shared by all tasks: a phrase whose
place was hit too rarely is itself too rare.  The table bounds what is broadcast
and what the last pass sends on; the counts themselves are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.near_dedup import BASE, mixed
from tallyweave.llm.text import stored, text_of
from tallyweave.llm.workers import bound_batches, ship_package

LONGEST = 4
TABLE_BITS, PAGE_BITS = 25, 16
# Bytes of text whose words are sorted together.
BLOCK_BYTES = 2_000_000
# Bytes of counted phrases that a task adds up before it sends them on.
HELD_BYTES = 64_000_000
# Bytes of text for one task.  Each task sends every frequent phrase that it meets, so small tasks would repeat most of them.
TASK_BYTES = 256_000_000
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
WORD, BLANK, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = END
# Groups that the best phrases of one language are first looked for in.
RANKING_GROUPS = 64

Block = tuple[str, bytes]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Lower-cased text of one language at a time, cut between pieces."""
    for batch in batches:
        languages = batch.column("lang")
        for language in pc.unique(languages).to_pylist():
            texts = batch.column("text").filter(pc.equal(languages, language)).cast(pa.binary())
            data = b"\n".join(texts.to_pylist()).lower()
            start = 0
            while start < len(data):
                cut = PIECE_END.search(data, start + BLOCK_BYTES)
                end = cut.end() if cut else len(data)
                yield language, data[start:end]
                start = end


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``2**bits`` of each."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(2**bits - 1, base)])) for base in (BASE, inverse))


class Suffixes:
    """The words of a block, and how far the phrases that begin at each may reach."""

    def __init__(self, language: str, data: bytes):
        self.data = data
        chars = np.frombuffer(data, np.uint8)
        kinds = KINDS[chars]
        inside = np.concatenate([[False], kinds == WORD, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        # A word's hash is the difference of two running sums, taken back to position 0.
        powers, back = _powers(max(len(data), BLOCK_BYTES).bit_length())
        sums = np.concatenate([[np.uint64(0)], np.cumsum((chars + np.uint64(1)) * powers[: len(chars)])])
        self.words = mixed((sums[self.ends] - sums[self.starts]) * back[self.starts])
        piece = np.searchsorted(np.flatnonzero(kinds == END), self.starts)
        #: Words from each one to the end of its piece.
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
        self.seed = np.uint64(crc32(language.encode()))

    def deeper(self, pointers: np.ndarray, hashes: np.ndarray | None, depth: int) -> np.ndarray:
        """Hashes of the phrases that reach to word ``depth`` from each pointer, given those one word shorter."""
        before = self.seed if hashes is None else hashes
        return mixed((before + self.words[pointers + depth]) * BASE)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words, each with one blank behind it, and where each begins."""
        chars = np.append(np.frombuffer(self.data, np.uint8), np.uint8(0x20))
        kept = KINDS[chars] == WORD
        chars[~kept] = 0x20
        kept[self.ends] = True
        return chars[kept], np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])

    def phrases(self, pointers: np.ndarray, depth: int) -> pa.Array:
        """The phrases that reach to word ``depth`` from each pointer."""
        chars, begins = self.spaced
        first = begins[pointers]
        lengths = begins[pointers + depth + 1] - 1 - first
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        text = chars[np.repeat(first - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(pointers), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.uint32)


def _hit_table(least: int, known: int, longest: int, often: Broadcast | None):
    """Counts how often each place of the table is hit, up to ``least``, by phrases of more than ``known`` words.

    Only phrases are counted whose parts can be frequent, as far as ``often`` tells.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**TABLE_BITS, np.uint8)
        promising = np.unpackbits(np.frombuffer(often.value, np.uint8)).view(bool) if often else None
        for block in _blocks(batches):
            suffixes, hashes = Suffixes(*block), None
            pointers, shorter = np.arange(len(suffixes.words)), np.ones(len(suffixes.words) + 1, bool)
            for depth in range(longest):
                stay = (suffixes.left[pointers] > depth) & shorter[pointers + (depth > 0)]
                pointers, hashes = pointers[stay], None if hashes is None else hashes[stay]
                hashes = suffixes.deeper(pointers, hashes, depth)
                if depth < known:
                    stay = promising[_place(hashes)]
                    pointers, hashes = pointers[stay], hashes[stay]
                else:
                    places, hits = np.unique(_place(hashes), return_counts=True)
                    table[places] = np.minimum(table[places] + hits, least)
                shorter = np.zeros_like(shorter)
                shorter[pointers] = True
        for page in range(2 ** (TABLE_BITS - PAGE_BITS)):
            hits = table[page << PAGE_BITS : (page + 1) << PAGE_BITS]
            hit = np.flatnonzero(hits)
            if len(hit):
                yield pa.RecordBatch.from_pydict(
                    {"page": [page], "places": [hit.astype(np.uint16).tobytes()], "hits": [hits[hit].tobytes()]}
                )

    return count


def _merge_pages(least: int):
    """Adds up the tasks' tables and keeps which places were hit often enough, as bits."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                page = pages.setdefault(row["page"], np.zeros(2**PAGE_BITS, np.uint8))
                places = np.frombuffer(row["places"], np.uint16)
                page[places] = np.minimum(page[places].astype(np.uint16) + np.frombuffer(row["hits"], np.uint8), least)
        for number, page in pages.items():
            yield pa.RecordBatch.from_pydict({"page": [number], "often": [np.packbits(page >= least).tobytes()]})

    return merge


def _count_phrases(often: Broadcast):
    """Counts a block's phrases of one word and more, and all its words under the empty phrase."""

    def added_up(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    def send(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        phrases = counts.column("phrase").cast(pa.string())
        yield from counts.set_column(1, "phrase", phrases).to_batches(2**16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        promising = np.unpackbits(np.frombuffer(often.value, np.uint8)).view(bool)
        held: list[pa.Table] = []
        for block in _blocks(batches):
            suffixes, hashes = Suffixes(*block), None
            pointers, partition = np.arange(len(suffixes.words)), np.uint64(0)
            found = [(pa.array([""], pa.large_string()), np.array([len(pointers)]))]
            ranks = np.unique(suffixes.words, return_inverse=True)[1].astype(np.uint64)
            shorter = np.ones(len(pointers) + 1, bool)
            for depth in range(LONGEST):
                hashes = suffixes.deeper(pointers, hashes, depth)
                # A phrase is no more frequent than what is left without its first or its last word.
                stay = promising[_place(hashes)] & shorter[pointers + (depth > 0)]
                pointers, hashes = pointers[stay], hashes[stay]
                keys = ranks[pointers + depth] | ((partition if depth == 0 else partition[stay]) << np.uint64(32))
                order = np.argsort(keys)
                pointers, hashes, keys = pointers[order], hashes[order], keys[order]
                new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
                firsts = np.flatnonzero(new)
                found.append((suffixes.phrases(pointers[firsts], depth), np.diff(np.append(firsts, len(keys)))))
                shorter = np.zeros_like(shorter)
                shorter[pointers] = True
                further = suffixes.left[pointers] > depth + 1
                pointers, hashes = pointers[further], hashes[further]
                partition = np.cumsum(new)[further].astype(np.uint64)
            held += [pa.table({"lang": pa.repeat(block[0], len(sizes)), "phrase": phrases, "n": sizes}) for phrases, sizes in found]
            if sum(table.nbytes for table in held) > HELD_BYTES:
                held = [added_up(held)]
                # Where adding up makes little room, it would soon be due again.
                if held[0].nbytes > HELD_BYTES // 2:
                    yield from send(held.pop())
        if held:
            yield from send(added_up(held))

    return count


def _counts_by_task(docs: DataFrame, least: int, text: str, lang: str) -> DataFrame:
    """``lang, phrase, n`` of all phrases that can be frequent, as each task has counted them."""
    spark = docs.sparkSession
    ship_package(spark.sparkContext)
    bound_batches(spark)
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), text_of(docs[text]).alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, -(-text_bytes // TASK_BYTES)))
    bits, often = np.zeros(2 ** (TABLE_BITS - 3), np.uint8), None
    size = 2 ** (PAGE_BITS - 3)
    # Short phrases first: they leave few of the long ones to count, so the table does not fill up.
    for known, longest in ((0, 2), (2, LONGEST)):
        hits = texts.mapInArrow(_hit_table(least, known, longest, often), "page long, places binary, hits binary")
        for row in hits.repartition("page").mapInArrow(_merge_pages(least), "page long, often binary").collect():
            bits[row["page"] * size : (row["page"] + 1) * size] |= np.frombuffer(row["often"], np.uint8)
        often = spark.sparkContext.broadcast(bits.tobytes())
    return texts.mapInArrow(_count_phrases(often), "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, n`` of every phrase of one to four words met ``least`` times or more.

    The empty phrase holds the number of all words of its language.  ``least`` is
    255 at most.
    """
    counted = _counts_by_task(docs, least, text, lang)
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def _cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with its weakest cut: ``l`` and ``r`` of the parts, and the score."""
    size = F.size("words")
    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # 38 digits hold the product of any count.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _swallowed(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates that occur mostly inside one longer candidate."""
    longer = candidates.where(F.size("words") > 2)
    inner = [(first, length) for length in (2, 3) for first in range(1, LONGEST - length + 2)]
    parts = [F.when((F.size("words") > n) & (F.size("words") >= i + n - 1), _part(i, n)) for i, n in inner]
    within = longer.select("lang", F.explode(F.array(*parts)).alias("phrase"), "a").where(F.col("phrase").isNotNull())
    most = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return candidates.join(most, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("a")).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, within: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Text is lower-cased (A-Z), split into pieces at punctuation marks and line
    ends, and those into words at blanks.  A phrase has two to four words of one
    piece and occurs ``a >= least`` times.  Cut in two, its parts occur ``l`` and
    ``r`` times, and its score is ``2000000 * a / (l + r)``, rounded down, at the
    cut where that is least.  A phrase that lies to ``within`` per cent or more
    inside a longer one is left out.  ``n`` is the number of the language's words.

    Null and empty texts have no phrases, a null language counts as ``und``,
    repeated rows count each time, and ties are ordered by count and phrase.  A
    table without phrases gives an empty result.
    """
    counts = stored(phrase_counts(docs, least, text, lang), "phrase-counts")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    scored = _cuts(candidates, counts).join(_swallowed(candidates, within), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each group hold the best of all, so no task orders a whole language.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))).orderBy(*best)
    short = scored.withColumn("place", F.row_number().over(group)).where(F.col("place") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
