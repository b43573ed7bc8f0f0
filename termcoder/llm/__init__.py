"""Operators for preparing training text: filter, deduplicate, mix, pack, shard and search.

Every module has an operator with parameters that takes and returns
DataFrames, and a ``..._from_dir(spark, data_dir)`` function that applies it
to a whole table of a folder. Nothing outside this package imports it.
"""
