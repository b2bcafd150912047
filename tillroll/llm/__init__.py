"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and, where it has one, the
``*_from(spark, base)`` function that applies it to the tables below a folder.
"""
