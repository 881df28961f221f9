"""Batch jobs.

Each job takes a SparkSession and the directory of the input tables, and returns its result as a DataFrame. Jobs
that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide reference queries in plain DuckDB SQL for the tests.
"""
