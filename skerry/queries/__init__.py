"""Predefined web crawl queries, as functions of ``(spark, data_dir)``.

``data_dir`` holds one ``<table>.parquet`` for each table described in the README. Queries that
persist results write them to a new folder under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a ``<QUERY>_SQL`` constant beside the function provides an
independent reference implementation in DuckDB's dialect. The tests compare the two.
"""
