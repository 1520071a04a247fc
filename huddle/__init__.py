"""huddle: a Spark-native lake builder and query library for football tracking data.

The library turns raw tracking samples, games, plays, player records and scraped
biographies into a roster and six per-position play tables, checks them, and
publishes them as a partitioned Parquet lake. On top of the lake it answers
analytical questions (quarterback efficiency, pass rush, receiver usage, ...)
using only built-in DataFrame operations, so Catalyst can prune, push down and
pipeline every step.

Layout:

- ``huddle.sources``   declared schemas, readers, loaders with quarantine, writers
- ``huddle.functions`` column expressions (ids, names, heights, dates, teams)
- ``huddle.operators`` reusable relational building blocks (ordered dedup, top-k, graphs)
- ``huddle.plans``     the table builders, checks, analyses and lake jobs
- ``huddle.streaming`` Structured Streaming versions of the tracking ingest
- ``huddle.jobs``      one function per query, taking ``(spark, source_dir)``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
