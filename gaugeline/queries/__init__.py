"""Predefined queries that take a Spark session and a snapshot directory and return a DataFrame.

They run the operators and jobs against the snapshot's tables and reference time. Queries whose job
writes output use a new directory under ``spark.checkpoint.dir`` and return the data read from it.

Where a result can be expressed in SQL, an adjacent ``*_SQL`` constant is an independent reference
implementation for DuckDB (UTC session, tables registered as views). The tests compare the two.
"""
