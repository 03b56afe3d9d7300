"""Queries that run each job and operator on a directory of tables, with the signature ``(spark, data_dir)``.

The input directory is read-only. Queries that write data use a new lake in the session's shared directory. Where the
result can be expressed in SQL, a constant next to the query holds the DuckDB reference SQL that tests compare against.
"""
