"""How many texts a Python worker gets at once."""

import pandas as pd
from pyspark.sql.functions import pandas_udf

from tallyweave.llm.language_model import fit_word_model
from tallyweave.llm.toxicity import fit_toxicity
from tallyweave.llm.workers import BATCH_BYTES, BATCH_SIZE


def long_texts(session):
    return session.range(0, 12, 1, 1).selectExpr("id as doc_id", "repeat('word ', 200000) as text")


def largest_batch(docs) -> int:
    @pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    return max(row[0] for row in docs.select(batch_bytes("text")).collect())


def test_toxicity_takes_long_texts_in_small_batches(spark):
    docs = long_texts(spark.newSession())
    fit_toxicity(docs, docs.selectExpr("doc_id", "0 as toxic"))
    assert largest_batch(docs) <= BATCH_BYTES + 1_000_000


def test_a_limit_of_the_session_is_kept(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE, "2000000")
    fit_toxicity(long_texts(session), session.createDataFrame([], "doc_id long, toxic int"))
    assert session.conf.get(BATCH_SIZE) == "2000000"


def test_word_model_takes_long_texts_in_small_batches(spark):
    docs = long_texts(spark.newSession())
    fit_word_model(docs, sweeps=1)
    assert largest_batch(docs) <= BATCH_BYTES + 1_000_000
