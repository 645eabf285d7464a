"""Named queries: functions that take ``(spark, location)`` and return a DataFrame.

``location`` is a directory of raw tables. Read-only queries also accept a warehouse, in which case
they read its landed messages and telemetry. Previews also accept a directory of ``inputs``.

Queries that return a job's output run the job in a new warehouse under the shared scratch
directory, so they never modify ``location``.
"""
