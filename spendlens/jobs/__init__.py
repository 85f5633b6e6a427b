"""Jobs over a folder of the service's tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds
one Parquet table per name (``billing_export.parquet``, ``daily_usage.parquet``
and so on). Keyword parameters default to the snapshot the tables describe:
checks run at ``2026-01-01 12:00:00`` UTC, reports cover the stored half year.
"""
