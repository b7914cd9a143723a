"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the event tables
(``src_events``, ``dst_events``, ``event_changes``), the control table ``sync_cursors`` or the
``client_scores`` table from ``tables_dir`` and returns its result. Jobs that write (staging,
new target versions, cursor rows, quarantine, delivered lists) write below a fresh folder in the
shared ``spark.checkpoint.dir`` and return what they read back.

Where the result of a job can be stated in plain SQL, the module keeps that SQL next to the job
as a constant named ``<JOB>_SQL``; the tests run it in DuckDB over the same tables and compare.
"""
