"""Brings this package, and texts in small batches, to the Python workers of a Spark application."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
# A worker needs many times the room of the texts that it has at once.
BATCH_BYTES = 4_000_000


@cache
def ship_package(context: SparkContext) -> None:
    """Send the package's source to all executors once, so that workers can import it."""
    folder = tempfile.mkdtemp(prefix="tallyweave-package-")
    archive = shutil.make_archive(f"{folder}/tallyweave", "zip", PACKAGE.parent, PACKAGE.name)
    context.addPyFile(archive)


def bound_batches(spark: SparkSession) -> None:
    """Let workers get at most ``BATCH_BYTES`` of texts at a time, unless the session has a limit of its own.

    Spark counts rows otherwise, so that long texts make large batches.  The limit
    stays with the session, as Spark reads it only when a result is asked for.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, str(BATCH_BYTES))
