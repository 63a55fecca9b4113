"""Batch jobs, each with a ``(spark, data_dir)`` entry point that queries a directory of tables."""
