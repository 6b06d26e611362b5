"""Batch jobs and report queries composed from the operators.

Every report function takes ``(spark, tables_dir)``: the session and the
folder holding the lake's tables as Parquet datasets named after the table.
"""
