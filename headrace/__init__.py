"""Headrace: ingestion and incremental analytics on Apache Spark.

``sources`` reads topics, files, pages and APIs into DataFrames and writes tables. ``functions`` and
``operators`` provide column-level and table-level transformations. ``streaming`` updates tables
incrementally, and ``plans`` combines all of these into runnable jobs.
"""

__version__ = "0.1.0"
