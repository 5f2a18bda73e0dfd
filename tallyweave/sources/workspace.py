"""Folder layout of the system's stored state.

All state lives in Parquet tables under one root on a shared, Hadoop-compatible
file system::

    landing/spark_batch=N/through_batch=B/   records landed by micro-batch N
    deltas/spark_batch=N/through_batch=B/    per (micro-batch, key) increments of N
    known/<stream>/hour=H/spark_batch=N/     ids of the messages that a stream has stored
    quarantine/spark_batch=N/                messages of N without a key or a valid value
    signals/spark_batch=N/   cuts named by completion signals, as followed while running
    master/first_cycle=F/cycle=C/    records of cycle C, promoted by the run starting at cycle F
    batch_view/cycle=C/      batch view version C
    batch_log/               what was done at each cycle (the commit point)
    rejects/                 archive lines that could not be parsed
    checkpoint/<stream>/     Structured Streaming checkpoints
    export/                  the serving-store export

The root defaults to a fresh folder under the session's ``spark.checkpoint.dir``,
which on a cluster names a shared folder that survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return root.rstrip("/")


def context_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes under the configured shared folder.

    When the setting was given to the session after its context started, it is
    handed to the context; an existing context folder is left as it is.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
    return context.getCheckpointDir()


class Workspace:
    """Paths of the stored tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """A new, unused root for one run of job ``name``."""
        return cls(f"{checkpoint_root(spark)}/tallyweave/{name}-{uuid.uuid4().hex}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root,) + parts)

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def deltas(self) -> str:
        return self.path("deltas")

    @property
    def master(self) -> str:
        return self.path("master")

    @property
    def batch_view(self) -> str:
        return self.path("batch_view")

    @property
    def batch_log(self) -> str:
        return self.path("batch_log")

    @property
    def rejects(self) -> str:
        return self.path("rejects")

    @property
    def export(self) -> str:
        return self.path("export")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def signals(self) -> str:
        return self.path("signals")

    def known(self, stream: str) -> str:
        return self.path("known", stream)

    def checkpoint(self, stream: str) -> str:
        return self.path("checkpoint", stream)

    def output(self, name: str) -> str:
        return self.path("output", name)
