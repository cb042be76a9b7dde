"""Ready-to-run analyses. Each takes a SparkSession and the directory containing the input tables.

A plan runs an operator or job with the dates, arms and seed in ``settings``; call the operator or
job directly to use other values. Plans that write tables use a new directory under
``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries, written independently
of the Spark code so that the tests can compare their results.
"""
