"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own general interface, and a report function ``(spark, tables_dir)`` that
applies it to the corpus tables.
"""
