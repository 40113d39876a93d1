"""Jobs over a dataset folder: each takes ``(spark, base)`` where ``base``
holds the parquet tables, and returns a DataFrame."""
