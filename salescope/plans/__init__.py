"""Named jobs over a folder of tables.

Each job takes ``(spark, folder)`` -- ``folder`` holds ``sale_events.parquet``
and the saved tables -- plus keyword parameters, and returns a DataFrame
without running it.
"""
