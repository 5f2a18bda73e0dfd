"""Report of the application's launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.launches import launch_settings
from tallyweave.sources.tables import read_table


def app_entry_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch, whether its arguments were valid, and its four settings when they were."""
    return launch_settings(read_table(spark, data_dir, "app_launches"))
