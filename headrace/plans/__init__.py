"""Spark jobs, organized into one package per domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. All other parameters
are keyword arguments. Three are common across jobs:

``store``
    The directory for the job's tables and checkpoints. Pass the same directory to resume; if omitted,
    each run gets a new one under ``spark.checkpoint.dir``. Each job needs its own directory.
``now``
    The reference time in UTC. Defaults to the export time of the input tables, so that results
    are reproducible. ``None`` means the current time.
``continuous``
    Keeps a streaming job running, using the current time, instead of stopping once it has caught up.

The logic lives in DataFrame transformations alongside the jobs. Each package's ``sql`` module defines
equivalent DuckDB queries, which the tests use to validate the job output.
"""
