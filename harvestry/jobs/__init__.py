"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``target``, the warehouse directory. It defaults to a new
subdirectory of the shared directory set by ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries, used only by tests.
"""
