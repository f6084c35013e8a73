"""Predefined queries. Each function takes a SparkSession and a directory of tables, and returns a DataFrame.

Reports also accept a ``Warehouse`` instead of a directory, so they can read job output. The functions
in ``runs`` instead run a job on a temporary working copy and return its output.

Most queries have an equivalent DuckDB SQL statement in ``sql/``. Tests verify that the results match.
"""
