"""Toxicity scores from gradient-boosted trees over a few dense text features.

A lexicon of word beginnings that mark toxic texts is learned from labelled
documents.  Each text then becomes densities of lexicon words, their nearness to
the second person, and rates of capitals, punctuation and obfuscated words.
Boosted trees score these, and isotonic regression turns scores into
probabilities.
"""

from __future__ import annotations

import re
from functools import cached_property

import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyweave.llm.text import stored, text_of
from tallyweave.llm.workers import bound_batches, ship_package

FEATURES = ("toxic_share", "toxic_words", "toxic_kinds", "near_person", "capitals", "punctuation", "obfuscated")

# Second-person words of the corpus' languages (English, German, French, Spanish).
SECOND_PERSON = frozenset("you your yours du dich dir dein ihr euch tu te toi ton vous votre tú ti tus usted ustedes".split())

WORD = re.compile(r"\w+")
OBFUSCATED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())

# Beginnings of words that can enter the lexicon, by length; whole words enter too.
STEM_LENGTHS = (5, 6, 7, 8)
REMEMBERED = 1_000_000


def stems_of(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    return [f"{word}$", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


class Lexicon:
    """Stems that mark toxic texts, with what a worker has looked up so far."""

    def __init__(self, stems: set[str]):
        self.stems = stems

    @cached_property
    def known(self) -> _Lookup:
        return _Lookup(self.stems)

    def __getstate__(self) -> dict:
        return {"stems": self.stems}

    def features(self, text: str) -> tuple[float, ...]:
        words, known = WORD.findall(text.lower()), self.known
        marks = list(map(known.__getitem__, words))
        hits = sum(marks)
        kinds = near = 0
        if hits:
            places = [i for i, mark in enumerate(marks) if mark]
            kinds = len({words[i] for i in places})
            near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in places)
        if len(known) > REMEMBERED:
            known.clear()
        size, n = max(len(text), 1), max(len(words), 1)
        capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        punctuation = sum(map(text.count, PUNCTUATION))
        return hits / n, float(hits), float(kinds), near / n, capitals / size, punctuation / size, len(OBFUSCATED.findall(text)) / n


class _Lookup(dict):
    """Word to 1 if one of its stems is in the lexicon, else 0."""

    def __init__(self, stems: set[str]):
        self.stems = stems

    def __missing__(self, word: str) -> int:
        self[word] = found = int(not self.stems.isdisjoint(stems_of(word)))
        return found


def _feature_column(lexicon: Broadcast, text: Column) -> Column:
    schema = ", ".join(f"{name} double" for name in FEATURES)

    @pandas_udf(schema)
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lexicon.value.features(t) for t in texts], columns=FEATURES)

    return features(text_of(text))


def learn_lexicon(examples: DataFrame, size: int, least: int = 3) -> set[str]:
    """The ``size`` stems most typical of toxic examples (columns ``text``, ``label``).

    A stem must occur in ``least`` toxic examples and be at least ten times as
    frequent there as in the others.
    """

    @pandas_udf("array<string>")
    def stems(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({s for w in set(WORD.findall(t.lower())) for s in stems_of(w)}))

    totals = examples.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (max(int(n or 0), 1) for n in totals)
    counts = examples.select("label", F.explode(stems("text")).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    best = counts.where((F.col("toxic") >= least) & (ratio >= 10)).orderBy((ratio * F.sqrt("toxic")).desc(), "stem")
    stems = [r["stem"] for r in best.select("stem").limit(20 * size).collect()]
    found = set(stems)
    # A stem says nothing new where a shorter one of the same word is there.
    shortest = [s for s in stems if not any(s[:n] in found for n in STEM_LENGTHS if n < len(s))]
    return set(shortest[:size])


class ToxicityModel:
    """A fitted lexicon, trees and calibration; without both labels, the share of toxic examples."""

    def __init__(
        self,
        lexicon: Broadcast | None,
        trees: GBTClassificationModel | None,
        calibration: IsotonicRegressionModel | None,
        base_rate: float,
    ):
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Each row as the struct ``document``, beside ``toxicity``: the probability that it is toxic.

        Null and empty texts have features of zero and get a score like any other.
        """
        rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
        if self.trees is None:
            return rows.withColumn("toxicity", F.lit(self.base_rate))
        features = _feature_column(self.lexicon, F.col("document")[text])
        raw = _raw_scores(self.trees, rows.withColumn("features", features))
        scored = self.calibration.transform(raw)
        return scored.select("document", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def _raw_scores(trees: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    flat = featured.select("*", "features.*").drop("features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(flat)
    scored = trees.transform(assembled).withColumn("raw_score", vector_to_array("probability")[1])
    return scored.drop("vector", "rawPrediction", "probability", "prediction", *FEATURES)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    lexicon_size: int = 500,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 or 0.

    Takes at most ``max_examples`` of them, evenly by a hash of their key.  The
    lexicon is learned on one half, the trees and their calibration on the other,
    so that neither sees how well the lexicon fits its own examples.  Null
    labels and keys are passed over.
    """
    spark = docs.sparkSession
    ship_package(spark.sparkContext)
    bound_batches(spark)
    marked = labels.select(labels[key].alias("id"), labels[label].cast("int").alias("label")).where("label in (0, 1)").distinct()
    labelled = marked.count()
    keep = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_examples / max(labelled, 1)))
    texts = docs.select(docs[key].alias("id"), text_of(docs[text]).alias("text"))
    examples = stored(texts.join(marked.where(keep), "id"), "toxicity-examples")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2))

    known = examples.groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in known}
    base_rate = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return ToxicityModel(None, None, None, base_rate)
    stems = learn_lexicon(examples.where(part == 0), lexicon_size)
    lexicon = spark.sparkContext.broadcast(Lexicon(stems))  # at most lexicon_size stems
    fitting = stored(
        examples.where(part == 1).select(F.col("label").cast("double").alias("label"), _feature_column(lexicon, F.col("text")).alias("features")),
        "toxicity-features",
    )
    if fitting.select("label").distinct().count() < 2:
        return ToxicityModel(None, None, None, base_rate)
    flat = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(fitting.select("label", "features.*"))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, seed=7).fit(flat)
    calibration = IsotonicRegression(featuresCol="raw_score", labelCol="label", predictionCol="calibrated").fit(_raw_scores(trees, fitting))
    return ToxicityModel(lexicon, trees, calibration, base_rate)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents, with their own columns, that score below ``threshold``."""
    return fit_toxicity(docs, labels).score(docs).where(F.col("toxicity") < threshold).select("document.*")
