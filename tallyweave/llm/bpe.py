"""Byte-level BPE over texts: token ids from a public rank file, and back.

A text is cut into pre-tokens by a split pattern.  A minimal perfect hash finds
pre-tokens that are whole tokens of the vocabulary; the others are merged from
single bytes, lowest rank first, by a heap over linked pieces, so that even a
pre-token of a million bytes takes n log n steps.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tallyweave.llm.text import text_of
from tallyweave.llm.workers import bound_batches, ship_package

# How the public rank files' authors split text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words, and as many pre-tokens, whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

pre_tokens = regex.compile(SPLIT_PATTERN).findall


class PerfectHash:
    """Maps each of n fixed keys to its own slot below n.

    Keys fall into buckets of about two.  A bucket keeps the seed that sends
    all of its keys to free slots; buckets of one key name the slot itself, as
    ``-1 - slot``.  Other keys also get some slot, so callers compare the key.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.seeds = array("q", bytes(8 * max(1, self.size // 2)))
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh64_intdigest(key) % len(self.seeds), []).append(key)
        taken = bytearray(self.size)
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                slot = taken.index(0)
                self.seeds[bucket] = -1 - slot
                taken[slot] = 1
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh64_intdigest(key, seed) % self.size for key in members}
                if len(slots) == len(members) and not any(taken[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for slot in slots:
                taken[slot] = 1

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxhash.xxh64_intdigest(key) % len(self.seeds)]
        return -1 - seed if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.size


class Vocabulary:
    """Tokens by id, where a lower id merges first."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.hash = PerfectHash(tokens)
        self.slots = array("i", bytes(4 * len(tokens)))
        for token_id, token in enumerate(tokens):
            self.slots[self.hash.slot(token)] = token_id

    @classmethod
    def load(cls, rank_file: str) -> Vocabulary:
        """Read lines of a base64 token and its rank; ranks must run from 0 without gaps."""
        with open(rank_file, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{rank_file}: ranks are not gapless")
        return cls([token for _, token in ranked])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("tokens", "hash", "slots")}

    def encode(self, piece: str) -> bytes:
        """Packed ids of one pre-token."""
        raw = piece.encode()
        whole = self.find(raw)
        return array("i", [whole] if whole is not None else self.merge(raw)).tobytes()

    def find(self, piece: bytes) -> int | None:
        """Id of a whole token, through the perfect hash."""
        token_id = self.slots[self.hash.slot(piece)]
        return token_id if self.tokens[token_id] == piece else None

    @cached_property
    def merges(self) -> list[dict[int, int]]:
        """For each token, the tokens that can follow it and what the two join into."""
        ids = {token: i for i, token in enumerate(self.tokens)}
        merges: list[dict[int, int]] = [{} for _ in self.tokens]
        for token, i in ids.items():
            for cut in range(1, len(token)):
                if token[:cut] in ids and token[cut:] in ids:
                    merges[ids[token[:cut]]][ids[token[cut:]]] = i
        return merges

    @cached_property
    def single_bytes(self) -> list[int]:
        ids = {token: i for i, token in enumerate(self.tokens) if len(token) == 1}
        return [ids[bytes([b])] for b in range(256)]

    @cached_property
    def known(self) -> _Words:
        """What this worker has encoded so far."""
        return _Words(_PreTokens(self))

    @cached_property
    def token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token itself: join the pair of lowest rank, leftmost first."""
        merges, end = self.merges, len(piece)
        ids = list(map(self.single_bytes.__getitem__, piece))
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # What each position joins into with the one after it, if anything.
        joins = [merges[left].get(right) for left, right in zip(ids, ids[1:])] + [None]
        # An entry is the joined token's id above the left part's position.
        shift = end.bit_length()
        mask = (1 << shift) - 1
        heap = [joined << shift | at for at, joined in enumerate(joins) if joined is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            merged, at = entry >> shift, entry & mask
            if joins[at] != merged:
                continue  # one of the two has been joined elsewhere meanwhile
            right = after[at]
            ids[at], ids[right], joins[right] = merged, -1, None
            after[at] = following = after[right]
            if following < end:
                before[following] = at
                joins[at] = joined = merges[merged].get(ids[following])
                if joined is not None:
                    heappush(heap, joined << shift | at)
            else:
                joins[at] = None
            if (previous := before[at]) >= 0:
                joins[previous] = joined = merges[ids[previous]].get(merged)
                if joined is not None:
                    heappush(heap, joined << shift | previous)
        return [i for i in ids if i >= 0]


class _PreTokens(dict):
    """Pre-token to its ids as packed 32-bit integers; new ones are worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = self.vocabulary.encode(piece)
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class _SpacesMeet(Exception):
    """White space beside a space: the text can't be cut there."""


class _Words(dict):
    """What stands between two single spaces to the packed ids of it and the space before it."""

    def __init__(self, pieces: _PreTokens):
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpacesMeet
        # Letters after a space are one pre-token, remembered here alone.
        packed = self.pieces.vocabulary.encode(" " + word) if word.isalpha() else self.encode(" " + word)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, pre_tokens(text)))

    def encode_by_words(self, text: str) -> bytes:
        """The same ids; faster, as most words have been met before."""
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _SpacesMeet
            packed = self.encode(first) + b"".join(map(self.__getitem__, words))
        except _SpacesMeet:
            packed = self.encode(text)
        for known in (self, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()
        return packed


class ByteBpe:
    """Column functions that encode and decode with one rank file."""

    def __init__(self, spark: SparkSession, rank_file: str):
        ship_package(spark.sparkContext)
        bound_batches(spark)
        # As large as the vocabulary file, whatever the data.
        shared = spark.sparkContext.broadcast(Vocabulary.load(rank_file))
        self._encode = arrow_udf(_encoder(shared), ArrayType(IntegerType(), False))
        self._decode = arrow_udf(_decoder(shared), BinaryType())

    def encode(self, text: Column | str) -> Column:
        """Token ids of each text; special tokens' names are ordinary text, null counts as empty."""
        return self._encode(text_of(text))

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; null gives no bytes."""
        return F.coalesce(self._decode(ids), F.lit(b""))


def _encoder(vocabulary: Broadcast):
    def encode(texts: pa.Array) -> pa.Array:
        known, packed, ends = vocabulary.value.known, [], [0]
        for text in texts:
            packed.append(known.encode_by_words(text.as_py()))
            ends.append(ends[-1] + len(packed[-1]) // 4)
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return encode


def _decoder(vocabulary: Broadcast):
    def decode(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        tokens = vocabulary.value.token_array.take(ids.flatten())
        # The tokens' bytes lie end to end, so a text is what lies between its first and last token.
        starts = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset : tokens.offset + len(tokens) + 1]
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(starts[ends].astype(np.int32)), tokens.buffers()[2]]
        )

    return decode
