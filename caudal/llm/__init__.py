"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames, runs as Spark jobs and returns DataFrames.
The ``*_query(spark, data_dir)`` functions apply an operator to the tables of a folder.
"""
