"""Composed jobs over the click tables.

Every public job function takes ``(spark, folder)``, where ``folder`` holds
the raw tables as ``<name>.parquet``, and returns a lazy DataFrame; jobs that
write also write their tables before returning.
"""
