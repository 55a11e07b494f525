"""Scalar SQL expression builders.

Helpers take and return Spark SQL expression strings, so they compose freely, each expression reaches the JVM
in one call, and rows never pass through Python. Use :func:`~.sql.aliased_columns` to convert them to columns.
"""
