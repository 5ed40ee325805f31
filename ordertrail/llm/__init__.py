"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a report function ``(spark, data_dir) -> DataFrame`` that
applies it to a whole table of documents or pages.
"""
