"""querylens: search-log analytics on Spark.

The library reads tab-separated search logs, counts search keywords and
visited URLs, ranks the most frequent ones with ties kept, reports each
leading URL's share of traffic, and keeps typed record tables and saved
count tables up to date.  Every job is a plan of built-in DataFrame
expressions, so Spark's optimizer prunes columns, pushes filters into
the scan and combines partial aggregates before each shuffle.

Subpackages:

* ``functions``  column expressions (field splitting, keywords, times, percent text)
* ``sources``    readers and writers (the log table, text folders, count tables)
* ``operators``  DataFrame-to-DataFrame building blocks (dedupe, counts, top-N, sessions)
* ``plans``      complete queries and batch jobs over the log tables
* ``streaming``  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
