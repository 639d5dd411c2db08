"""Predefined queries over a directory of raw tables.

Each public query function takes ``(spark, data_dir)`` and returns a DataFrame with monetary
amounts cast to double. Queries that write output use a new directory under
``spark.checkpoint.dir``. To set the output path, use ``duebook.plans`` or ``duebook.streaming``.
"""
