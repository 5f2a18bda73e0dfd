"""Token counts under a unigram vocabulary, by dynamic programming over a shared trie.

The best segmentation of a word is the one whose pieces have the highest summed
log probability.  The forward scores of a prefix are the same for all words that
begin with it, so the distinct words are walked as a trie: in sorted order, each
word keeps the scores of what it shares with the word before and works out only
its own ending.  A word's token count is stored where the word ends.

White space counts too: a word keeps the spaces before it, as marks, and line
breaks stand alone.  No piece reaches across these cuts, so the words' best
segmentations together are the text's.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tallyweave.llm.text import text_of
from tallyweave.llm.workers import ship_package

WORD_START = "▁"
# Pieces have space marks only at their beginning, and none has a line break.
WORDS = re.compile(f"{WORD_START}*[^{WORD_START}\n]+|{WORD_START}+|\n")

# Characters of text whose words are looked up together, and words remembered between such groups.
GROUP_CHARS = 4_000_000
REMEMBERED = 1_000_000


class UnigramVocabulary:
    """Log probabilities of pieces, and the way a word is cut into them.

    Characters that no piece covers are spelled in UTF-8 bytes, one token each,
    at ``byte_score``, which is below every piece's score.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}  # words that this worker has counted so far

    @classmethod
    def from_pieces(cls, model_file: str) -> UnigramVocabulary:
        """Pieces of a sentencepiece model.

        The public model ranks its pieces but has no probabilities, so a piece
        of rank r gets Zipf's share, in proportion to 1 / (r + 1).
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranked = sorted(ids, key=lambda i: -model.get_score(i))
        total = sum(1 / (rank + 1) for rank in range(len(ranked)))
        return cls({model.id_to_piece(i): -math.log((rank + 1) * total) for rank, i in enumerate(ranked)})

    def count_tokens(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens in the best segmentation of each word; of equal scores the one with fewer tokens."""
        scores, longest, counts = self.scores, self.longest, {}
        best: list[tuple[float, int]] = [(0.0, 0)]  # per prefix: score and, negated, tokens
        last = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, tokens = best[end - 1]
                width = len(word[end - 1].encode())
                top = (score + width * self.byte_score, tokens - width)
                for start in range(max(0, end - longest), end):
                    if (piece := scores.get(word[start:end])) is not None:
                        score, tokens = best[start]
                        if (reached := (score + piece, tokens - 1)) > top:
                            top = reached
                best.append(top)
            counts[word] = -best[-1][1]
            last = word
        return counts


class TokenCounter:
    """A column function counting each text's tokens."""

    def __init__(self, spark: SparkSession, vocabulary: UnigramVocabulary):
        ship_package(spark.sparkContext)
        shared = spark.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file
        self._count = arrow_udf(_counter(shared), LongType())

    def count(self, text: Column | str) -> Column:
        """Tokens of the text, begun by a space mark, with all its white space; null and empty texts have none."""
        return self._count(text_of(text))


def _counter(vocabulary: Broadcast):
    def count(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = vocabulary.value.known
        totals: list[int] = []
        group: list[list[str]] = []
        chars = 0

        def settle() -> None:
            new = set().union(*group).difference(known)
            known.update(vocabulary.value.count_tokens(new))
            totals.extend(sum(map(known.__getitem__, words)) for words in group)
            group.clear()
            if len(known) > REMEMBERED:
                known.clear()

        for text in (value.as_py() for value in texts):
            group.append(WORDS.findall(WORD_START + text.replace(" ", WORD_START)) if text else [])
            chars += len(text)
            if chars > GROUP_CHARS:
                settle()
                chars = 0
        settle()
        return pa.array(totals, pa.int64())

    return count
