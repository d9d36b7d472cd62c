"""Reports built on the warehouse and its sources.

Most reports have two functions: one takes DataFrames, so it also works on the tables of a persisted
warehouse, and the other takes ``(spark, source_dir)`` and derives those tables from a snapshot archive.
"""
