"""Column expressions and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources.workspace import checkpoint_root

# Words are runs of ASCII letters and digits or of any characters beyond ASCII.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_of(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    Meant for words and other short strings: text beyond ASCII is translated
    character by character.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words_of(text: Column) -> Column:
    """Lower-cased words in order; an empty array for text without words."""
    return F.transform(F.array_remove(F.split(text, NON_WORD), ""), ascii_lower)


# Whether Spark removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives the
    planner the table's true size.  What was shuffled to make the table is
    removed once it is written.
    """
    return _written(df, scratch_folder(df.sparkSession, name))


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but only for a ``with`` block: its end removes the files."""
    spark = df.sparkSession
    folder = scratch_folder(spark, name)
    try:
        yield _written(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """An unused folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def as_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself where each row is one row of a Parquet file, else a stored copy of it.

    Only a read with filters and projections is such a frame.  After a join, a
    union or an ``explode``, several rows can share one file row.
    """
    plan = docs._jdf.queryExecution().analyzed()
    rows_only = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if rows_only and plan.nodeName().startswith(("Relation", "LogicalRelation")):
        try:
            docs.select("_metadata.row_index")
            return docs
        except AnalysisException:
            pass
    return stored(docs, "located")


def with_locator(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, beside its ``locator``.

    The locator names the file and the row in it that hold the document.  It
    tells rows apart even where ids are null or repeat, and the struct keeps
    the frame's own columns from clashing with an operator's.  Locators of two
    calls agree only for frames that ``as_files`` has returned.
    """
    docs = as_files(docs)
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("locator"),
    )
