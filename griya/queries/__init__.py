"""Predefined queries over a directory of Parquet tables, each with the signature ``query(spark, data_dir)``.

Queries that write use a new scratch directory. To keep the output, call the job in ``griya.plans``
or ``griya.streaming`` with your own directory. Each group has a ``*_sql`` module with equivalent
DuckDB queries, and the tests compare the results of the two.
"""
