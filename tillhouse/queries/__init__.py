"""Predefined queries over a directory of landing tables: ``query(spark, data_dir) -> DataFrame``.

Each is a thin wrapper that runs the library's jobs on those tables. Jobs that write use a new
location under ``spark.checkpoint.dir``, and their results are read back from there. Where a result
can be expressed in SQL, ``sql/`` holds an independent DuckDB reference query that the tests
compare against.
"""
