"""Ready-to-run queries. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

These functions are thin wrappers around the library's transformations and jobs. Queries that write
tables use a new warehouse under the directory set by ``spark.checkpoint.dir``.
"""
