"""Runnable jobs. Each public function takes ``(spark, tables_dir)``, where
``tables_dir`` holds the input tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that publish to a Lake write their tables and return a manifest."""
