"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write tables also accept a ``namespace``. Reusing a namespace resumes the stream or
overwrites the tables. If it is omitted, the query starts fresh under ``spark.checkpoint.dir``.

Most queries have an independent DuckDB reference implementation in ``sql/``.
"""
