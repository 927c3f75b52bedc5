"""Spark jobs. Each takes a SparkSession and an input data directory and returns a DataFrame.

Run parameters are keyword arguments. Jobs that write output accept `out_dir`, which defaults to
a new directory under `spark.checkpoint.dir`. A job module's companion `_sql` module contains
the DuckDB reference queries that the tests compare the job results against.
"""
