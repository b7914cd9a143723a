"""rowtide: keyed incremental replication and deterministic client splitting on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``rowtide.operators``), column
helpers (``rowtide.functions``), storage helpers (``rowtide.sources``), multi-step jobs that
write (``rowtide.plans``), a Structured Streaming sync (``rowtide.streaming``) and ready-made
jobs over a folder of Parquet tables (``rowtide.jobs``).
"""

__version__ = "0.1.0"
