"""The queries and jobs.  Each public query is a function of
``(spark, data_dir)`` reading the landed tables of ``data_dir``; the
DataFrame-level builders they compose take and return DataFrames."""
