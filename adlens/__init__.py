"""adlens: advertising event-log analytics on Apache Spark.

The package turns a landed ad request log (JSON lines or typed Parquet) into a
keyed, IP-enriched daily detail table (the ODS) and builds the traffic, funnel,
bidding and spend reports on top of it.  Every job is expressed with the
DataFrame / SQL API so Catalyst plans it and the work runs on the executors.

Layout:

* ``functions``  column expressions (IP parsing, KPI predicates, time, devices)
* ``operators``  DataFrame -> DataFrame building blocks (range join, dedupe, ...)
* ``sources``    readers and writers (JSON log scan, table storage)
* ``plans``      the queries and jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming versions of ingest and running reports
"""

__all__ = ["schemas"]
