"""Predefined jobs that run on a directory of source tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters are optional.
``data_dir`` contains the Parquet tables read by ``starmill.sources.tables``. Jobs that persist
data use a new scratch warehouse, so existing warehouses are not modified.
"""
