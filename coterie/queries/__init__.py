"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The README describes the folder's tables. A job that writes files also takes ``output``, which
defaults to a new folder under the checkpoint folder.

Where a result can be expressed in SQL, the job is followed by a ``..._SQL`` constant with a
reference query, in DuckDB's dialect over views named after the tables. The tests compare each
job's output against its reference query.
"""
