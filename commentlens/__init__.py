"""commentlens: video-comment analytics on Spark.

The library turns a log of fetched video comments into a cleaned, emotion-scored
comment table (silver), a star schema (gold) and daily per-video statistics, and
computes the report numbers over them.  Every step is a DataFrame function, so a
whole chain is one Catalyst plan that Spark can prune, push down and distribute.

Layout:

* ``functions``  column expressions (text cleaning, timestamps, rounding, labels)
* ``sources``    readers and writers (comment log, Parquet tables, API pages, JDBC)
* ``operators``  DataFrame operators (dedup, scoring, keys, star, daily, reports)
* ``plans``      whole stages: bronze, silver, gold, daily upsert, full run
* ``streaming``  Structured Streaming versions of the ingest stages
* ``jobs``       one function per named job over a folder of input tables
"""

__version__ = "0.1.0"
