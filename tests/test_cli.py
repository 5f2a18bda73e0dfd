"""The command-line entry point writes a report as Parquet."""

from tallyweave.__main__ import main


def test_cli_writes_a_report(spark, data_root, scratch):
    main(["batch_sum_by_key", f"{data_root}/sf0.001", "--output", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["key", "total"] and written.count() > 0
