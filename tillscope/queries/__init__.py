"""Predefined jobs that use the standard parameters.

Each job takes a SparkSession and a folder of ``<table>.parquet`` tables, and returns a DataFrame.
Jobs that write data also take an ``output`` folder and resume when rerun with the same one. If it
is omitted, they use a temporary folder that lasts until the application ends.
"""
