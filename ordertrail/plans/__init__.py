"""Reports and checks: one function per query.

Each query exists in two forms: a transform from DataFrames to a DataFrame,
and a job taking ``(spark, data_dir)`` that reads the tables it needs from a
folder of Parquet tables and applies the transform.
"""
