"""End-to-end jobs that read from an input directory.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``x_sql`` module reimplements the jobs of ``x`` in DuckDB SQL, and the tests compare the results.
"""
