"""Run one report from the command line.

    python -m tallyweave <report> <data_dir> [--output DIR] [--rows N]

With ``--output`` the report is written there as Parquet (replacing what was
there); otherwise its first rows are printed.  The session's
``spark.checkpoint.dir`` must name a shared folder for the reports that keep
state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyweave.reports import REPORTS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyweave", description="Run one tallyweave report.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the report here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyweave {args.report}").getOrCreate()
    report = REPORTS[args.report](spark, args.data_dir)
    if args.output:
        report.write.mode("overwrite").parquet(args.output)
    else:
        report.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
