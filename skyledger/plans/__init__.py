"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries only wire inputs to operators and jobs. Those that persist a table write it to a new directory
under ``spark.checkpoint.dir`` and return the data read back from it. A ``.sql`` file named after a query
holds the equivalent DuckDB SQL, and the tests check that both produce the same result.
"""
