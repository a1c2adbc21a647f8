"""seclog: security-log analytics on Spark.

Turns raw SSH authentication and web access log lines into typed event
tables, runs brute-force, compromise, path-traversal and traffic detections
over them, triages logins against an employee allow-list and exports
dashboard datasets.  Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions, so the same code runs on a laptop or a
cluster.

Layout:

* ``seclog.functions``  column expressions: trimming, patterns, time parsing
* ``seclog.sources``    readers and writers: tables, raw lines, CSV, directory
* ``seclog.operators``  parsers, detections, reports, audit, directory upkeep
* ``seclog.plans``      whole jobs over a data folder (ingest, hunt, export)
* ``seclog.streaming``  the same work as incremental Structured Streaming jobs
"""

__version__ = "0.1.0"
