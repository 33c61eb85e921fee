"""Preparation of language-model training text as Spark jobs.

Each module holds one operator with its own general interface (DataFrame in,
DataFrame out) and one job function taking ``(spark, folder)`` that applies it
to a whole table with production parameters.
"""
