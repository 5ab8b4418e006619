"""roadstat: an hourly road-traffic warehouse on Spark.

The package loads raw vehicle counts, geography lookups and free-text weather
reports into a star schema (five dimensions and one fact table), matches each
count to the weather in force at its place and time, and answers cross-tab and
trend questions over it.  Everything is expressed with the DataFrame API so
that Catalyst plans it and executors do the work.

Layout:

- ``sources``: readers for the raw tables and writers for stored tables.
- ``functions``: column expressions (typing, hour keys, text parsing, naming).
- ``operators``: reusable data operations (ingest, current counts, dimensions,
  weather periods, ordered-window helpers, sketches, models).
- ``plans``: the warehouse build, incremental loads and the reports.
- ``streaming``: Structured Streaming versions of ingest, dedup and merge.
- ``jobs``: runnable jobs of ``(spark, source_dir, ...)`` that read the raw
  tables from a folder and return a DataFrame.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
