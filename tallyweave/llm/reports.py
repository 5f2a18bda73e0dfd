"""The corpus operators applied to the stored tables, as functions ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.bpe import ByteBpe
from tallyweave.llm.collocations import collocations
from tallyweave.llm.decontamination import contamination
from tallyweave.llm.embedding_dedup import near_vectors
from tallyweave.llm.exact_dedup import find_copies
from tallyweave.llm.hard_negatives import hard_negatives
from tallyweave.llm.language_model import fit_word_model
from tallyweave.llm.licenses import find_licences
from tallyweave.llm.near_dedup import near_duplicates
from tallyweave.llm.sharding import shard_documents
from tallyweave.llm.token_counts import TokenCounter, UnigramVocabulary
from tallyweave.llm.toxicity import fit_toxicity
from tallyweave.llm.url_filter import judge_urls

# Registries and language editions whose pages are let through or kept out.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; a null id is in none."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 13-word passages of the benchmark."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each text under a word model that has learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    model = fit_word_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of licence notices, and the licence and similarity of the clearest."""
    found = find_licences(table(spark, data_dir, "documents"))
    clearest = F.array_max("notices")
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        clearest["licence"].alias("licence"),
        clearest["similarity"].alias("similarity"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens under the 32,000-piece vocabulary."""
    counter = TokenCounter(spark, UnigramVocabulary.from_pieces(tokenizer_file("piece_bpe_32k.model")))
    return table(spark, data_dir, "documents").select("doc_id", counter.count("text").alias("n_tokens"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    doc_id = F.col("document.doc_id")
    return model.score(docs.select("doc_id", "text")).select(
        doc_id.alias("doc_id"),
        F.coalesce(fold(doc_id, 3) == 1, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    bpe = ByteBpe(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in eight shards, and its shard once a ninth is appended."""
    placed = shard_documents(table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 80 % equal four-word shingles, and the one of each that stays."""
    found = near_duplicates(table(spark, data_dir, "documents"), width=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with its text stays."""
    found = find_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return collocations(table(spark, data_dir, "documents"))


def confusable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with each seventh row's label moved on to the next of ten."""
    vectors = table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.93 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))
