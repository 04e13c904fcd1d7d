"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that write output also take ``output_dir`` and publish a new version there. Each ``*_sql``
module holds DuckDB reference queries for its sibling module, which the tests compare against.
"""
