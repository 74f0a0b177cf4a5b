"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

The directory has a ``<name>.parquet`` for each table in :data:`tickwarden.sources.inputs.SCHEMAS`.
It is treated as read-only: queries that run a job create a new store in the shared scratch
directory, whose tables initially reference the source files without copying them.
"""
