"""The named jobs of the car price study.

Each job is a function of ``(spark, data_dir)`` that reads the tables stored as
``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs that have an exact
SQL statement of their result keep it next to the code as a ``*_SQL`` constant,
written for DuckDB over views named after the tables; the tests compare both.
"""
