"""The named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
