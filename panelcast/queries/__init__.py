"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

The input directory is never modified. A query that runs a job creates new tables for it in the
session's shared directory. Where a result can be expressed in SQL, the matching ``_sql`` module has
a DuckDB reference query, written independently of the Spark code so that tests can compare the two.
"""
