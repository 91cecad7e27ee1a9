"""cabmeter: taxi-trip stream analytics on Spark.

The package turns a topic of raw comma-separated trip records into the metrics a
live dashboard shows: the most driven routes with their zone names, pickup demand
per zone, hopping-window throughput and revenue, and sampled pipeline latency.
Every operator is a ``DataFrame -> DataFrame`` function, so the same code runs
over historical tables (batch) and over Structured Streaming sources.

Layout:

* ``sources``   readers for the record tables, raw trip files and zone lookup
* ``functions`` column expressions: field parsing, epoch arithmetic, payloads
* ``operators`` the relational building blocks (parse, dedup, windows, top-k, ...)
* ``plans``     the jobs a team runs, each composed from operators over a table folder
* ``streaming`` the resumable Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
