"""Complete queries and batch jobs over the log tables.

Every query is a function ``(spark, folder, ...)`` returning a lazy
DataFrame; ``folder`` holds the Parquet tables ``search_log``,
``log_runs`` and ``saved_counts``.
"""
