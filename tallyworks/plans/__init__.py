"""Analyses, with one package per subject area.

In each package, ``queries`` defines the queries as functions of ``(spark, data_dir)``, and ``jobs`` defines the
jobs that write results as functions of ``(spark, data_dir, output_dir=None)``. ``sql`` provides independent DuckDB
SQL reference implementations for the tests. The remaining modules contain the DataFrame transformations.
"""
