"""Operators that prepare training data for language models.

Each operator is a DataFrame function in its own module, and ``jobs`` applies them to the input tables.
Spark handles all partitioning and shuffling; within a task, NumPy processes text in batches of a few
megabytes. Documents are never truncated, so task memory scales with the longest document.

Nothing outside this package imports it.
"""
