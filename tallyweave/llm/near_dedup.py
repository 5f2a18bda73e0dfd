"""Near-duplicate documents through an inverted join of MinHash signatures.

Every distinct set of word shingles gets a signature of ``COORDINATES`` least
hash values and is posted under its (coordinate, value) pairs.  Two sets that
are similar enough agree on at least ``MATCHES`` coordinates, so they meet under
one of each set's rarest pairs; the frequent rest is skipped.  Under each pair
the sets are compared with a leader instead of with one another: a set that is
linked to the leader belongs to its component, and only pairs that still hold
several components go on with another leader.

Most pairs are told apart by little: first by the sizes of their sets, then by
the coordinates on which they agree and by a parity sketch, in which sets that
differ in ``d`` shingles differ in ``d`` bits at most.  Links are confirmed on the
full shingle sets, which are fetched for the remaining pairs alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyweave.llm.components import connected_components
from tallyweave.llm.text import as_files, stored, text_of, with_locator
from tallyweave.llm.workers import ship_package

# Of 40 coordinates, sets of Jaccard similarity 0.8 agree on fewer than 21 about once in 20,000 pairs.
COORDINATES, MATCHES = 40, 21
# A sketch holds one bit for every value of a shingle hash's first bits: whether their number is odd.
SKETCH_BITS = 11
# Words of a sketch folded onto itself, short enough to travel with every posting.
FOLDED = 8
# With each round, a pair that still holds several components gets so many times more leaders.
MORE_LEADERS = 16
# Bytes of text hashed at a time on a worker, which needs some 40 times as much memory.
GROUP_BYTES = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)
_draw = np.random.default_rng(20240229)
FACTORS = _draw.integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**63, COORDINATES, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to its own."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, the number of each word's text, and each word's last byte.

    Words are runs without white space, with A-Z lower-cased.
    """
    data = np.frombuffer("\n".join([*texts, ""]).encode().lower(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the difference of two running sums, taken back to position 0 by the inverse power.
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), np.uint64(pow(int(BASE), -1, 2**64)))]))
    words = mixed((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    return words, np.searchsorted(text_ends, starts, "right"), data[ends - 1]


def shingle_hashes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of each text's distinct shingles in order, and where each text's begin and end.

    A text of fewer than ``width`` words is one shingle.  At most 65,535 texts at a time.
    """
    words, owner, _ = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    shingles = np.zeros(len(words), np.uint64)
    left = firsts[owner + 1] - np.arange(len(words))  # words from here to the text's end
    for step in range(width):
        there = np.flatnonzero(left > step)
        shingles[there] = (shingles[there] + words[there + step]) * BASE
    whole = (left >= width) | ((counts[owner] < width) & (left == counts[owner]))
    keys = (owner[whole].astype(np.uint64) << np.uint64(48)) | (mixed(shingles[whole]) >> np.uint64(16))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64(2**48 - 1), bounds


def text_groups(texts: pd.Series):
    """The texts in lists of bounded size; a longer text is a list of its own."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and (size + len(text) > GROUP_BYTES or len(group) == 2**15):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's sketch, in words of 64 bits; the hashes are in order within a text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = (owner.astype(np.int64) << SKETCH_BITS) | (hashes >> np.uint64(48 - SKETCH_BITS)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])[: len(places)])
    odd = places[firsts[np.diff(np.append(firsts, len(places))) % 2 == 1]]
    sketches = np.zeros((len(bounds) - 1) << (SKETCH_BITS - 6), np.uint64)
    np.bitwise_or.at(sketches, odd >> 6, np.uint64(1) << (odd & 63).astype(np.uint64))
    return sketches.view(np.int64).reshape(len(bounds) - 1, -1)


def _signer(width: int):
    @pandas_udf("n_shingles long, set_hash long, signature array<int>, sketch array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        for group in text_groups(texts):
            hashes, bounds = shingle_hashes(group, width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signatures = np.zeros((len(group), COORDINATES), np.int32)
            set_hashes = np.zeros(len(group), np.uint64)
            if len(full):
                begin, spread = bounds[full], mixed(hashes)
                set_hashes[full] = np.add.reduceat(spread, begin)
                for i in range(COORDINATES):
                    least = np.minimum.reduceat(spread * FACTORS[i] + SHIFTS[i], begin)
                    signatures[full, i] = mixed(least).astype(np.uint32).view(np.int32)
            rows += zip(sizes, set_hashes.view(np.int64), signatures, parity_sketches(hashes, bounds))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "signature", "sketch"])

    return sign


def _packer(width: int):
    @pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        """Each text's shingle hashes in order, six bytes each."""
        packed: list[bytes] = []
        for group in text_groups(texts):
            hashes, bounds = shingle_hashes(group, width)
            low = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            packed += [low[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return pd.Series(packed)

    return pack


def _similar(percent: int):
    def unpack(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
        return wide.view("<u8").ravel()

    @pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(one, other):
            both = np.sort(np.concatenate([unpack(a), unpack(b)]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(found)

    return similar


def _folded(sketch: str) -> Column:
    """The sketch with its words laid over one another: the parity sketch of fewer bits."""
    words = range(2 ** (SKETCH_BITS - 6))
    laid = [[F.get(sketch, w) for w in words if w % FOLDED == i] for i in range(FOLDED)]
    return F.array(*[reduce(lambda x, y: x.bitwiseXOR(y), column) for column in laid])


def _sizes_allow(percent: int) -> Column:
    return F.least("n_shingles", "n_shingles_b") * 100 >= F.greatest("n_shingles", "n_shingles_b") * percent


def _differ_little(percent: int) -> Column:
    bits = sum((F.bit_count(F.get("folded", i).bitwiseXOR(F.get("folded_b", i))) for i in range(FOLDED)), F.lit(0))
    return bits * (100 + percent) <= (F.col("n_shingles") + F.col("n_shingles_b")) * (100 - percent)


def _may_be_similar(percent: int) -> Column:
    """Whether enough coordinates agree, and few enough bits of the sketches differ."""
    agree = F.zip_with("marks_a.signature", "marks_b.signature", lambda x, y: x == y)
    differ = F.zip_with("marks_a.sketch", "marks_b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    bits = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    both = F.col("marks_a.n_shingles") + F.col("marks_b.n_shingles")
    return (F.size(F.filter(agree, lambda same: same)) >= MATCHES) & (bits * (100 + percent) <= both * (100 - percent))


def _rarest(postings: DataFrame) -> DataFrame:
    """Of each set's coordinates the rarest that can decide, and only those under which others are posted.

    Leaves out the ``MATCHES - 1`` most frequent of a set: two sets that agree on
    more coordinates than that also agree on one of the others.
    """
    frequency = postings.groupBy("coordinate", "value").agg(F.count("*").alias("posted")).where("posted > 1")
    # Coordinates that no other set shares are the rarest; only their number matters.
    shared = postings.join(frequency, ["coordinate", "value"]).groupBy("node", "n_shingles", "folded").agg(
        F.array_sort(F.collect_list(F.struct("posted", "coordinate", "value"))).alias("found"), F.sum("posted").alias("weight")
    )
    rare = F.slice("found", 1, F.greatest(F.size("found") - MATCHES + 1, F.lit(0)))
    return shared.where(F.size("found") >= MATCHES).select("node", "n_shingles", "folded", "weight", F.explode(rare).alias("at")).select(
        "node", "n_shingles", "folded", "weight", "at.coordinate", "at.value"
    )


def _links(active: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that join all similar sets posted in ``active``."""
    spark, similar = active.sparkSession, _similar(percent)
    links = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "node long, root long")
    leaders = 1
    while True:
        placed = active.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_pairs = placed.groupBy("coordinate", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        active = stored(placed.join(open_pairs.select("coordinate", "value"), ["coordinate", "value"], "left_semi"), "open-postings")
        if active.isEmpty():
            return links
        seat = F.pmod(F.xxhash64("node"), F.lit(leaders)).alias("seat")
        leading = active.groupBy("coordinate", "value", seat).agg(F.max(F.struct("weight", "node", "root", "n_shingles", "folded")).alias("leader"))
        leading = stored(leading.select("coordinate", "value", "leader.node", "leader.root", "leader.n_shingles", "leader.folded"), "leaders")
        led = leading.select("coordinate", "value", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "n_shingles", "folded")])
        # The join itself passes over pairs that lie too far apart, so they are never written.
        meeting = (active["coordinate"] == led["coordinate"]) & (active["value"] == led["value"])
        near = (F.col("root") != F.col("root_b")) & _sizes_allow(percent) & _differ_little(percent)
        met = active.join(led, meeting & near).select("node", F.col("node_b").alias("b"))
        likely = met.select(F.col("node").alias("a"), "b").distinct()
        for end in ("a", "b"):
            marks = F.struct("n_shingles", "signature", "sketch").alias(f"marks_{end}")
            likely = likely.join(sets.select(F.col("node").alias(end), marks), end)
        likely = stored(likely.where(_may_be_similar(percent)).select("a", "b"), "likely-links")
        for end in ("a", "b"):
            likely = likely.join(sets.select(F.col("node").alias(end), F.col("hashes").alias(f"hashes_{end}")), end)
        new = stored(likely.where(similar("hashes_a", "hashes_b")).select("a", "b"), "links")
        links = links.unionByName(new)
        roots = connected_components(links)
        # A leader has met every set under its pair and is done there.
        active = active.drop("root").join(leading.drop("root"), ["coordinate", "value", "node"], "left_anti")
        leaders *= MORE_LEADERS


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``locator``, key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent.  ``component_id`` is the
    least key that links lead to, and that document is kept.  Null, empty and
    blank texts have no shingles and are linked with nothing; a null key comes
    after all others, and of rows repeating the least key the first is kept.
    """
    ship_package(docs.sparkSession.sparkContext)
    located = with_locator(docs)
    content = text_of(F.col("document")[text])
    signed = located.select("locator", F.col("document")[key].alias("id"), _signer(width)(content).alias("signed"))
    signed = stored(signed.select("locator", "id", "signed.*"), "signatures")
    full = signed.where("n_shingles > 0")
    # Equal sets are one node, whose text is read from any one of its documents.
    nodes = full.groupBy(F.col("set_hash").alias("node")).agg(F.min("locator").alias("locator"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "sketch")])
    nodes = stored(nodes, "shingle-sets")
    active = stored(_rarest(nodes.select("node", "n_shingles", _folded("sketch").alias("folded"), F.posexplode("signature").alias("coordinate", "value"))), "postings")
    posted = nodes.join(active.select("node").distinct(), "node", "left_semi")
    texts = located.select("locator", content.alias("content")).join(posted, "locator")
    sets = stored(texts.select("node", "n_shingles", "signature", "sketch", _packer(width)("content").alias("hashes")), "shingle-hashes")
    roots = connected_components(_links(active, sets, percent))

    placed = full.join(roots, full["set_hash"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set_hash"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "locator")).alias("first")
    components = placed.groupBy("root").agg(first)

    def rows(members: DataFrame, component: Column, kept: Column) -> DataFrame:
        return members.select("locator", F.col("id").alias(key), "n_shingles", component.alias("component_id"), kept.alias("kept"))

    linked = rows(placed.join(components, "root"), F.col("first.id"), F.col("locator") == F.col("first.locator"))
    return linked.unionByName(rows(signed.where("n_shingles = 0"), F.col("id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with their own columns, that stay when one of each component is kept."""
    docs = as_files(docs)
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select("locator")
    return with_locator(docs).join(dropped, "locator", "left_anti").select("document.*")
