"""Batch jobs and the batch and serving layers, each a declarative Spark plan.

Functions named like reports take ``(spark, data_dir)``: they read the input
tables from ``data_dir`` and return the report as a DataFrame.
"""
