"""Named queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

The directory holds the tables defined in `sources.schemas` as `<name>.parquet`. Queries that write output use a
new directory under `spark.checkpoint.dir` and return a DataFrame read back from it.

Where a query can be expressed in SQL, the adjacent `<NAME>_SQL` constant is its DuckDB reference implementation,
written for clarity rather than scale. The tests compare each query's result against this reference.
"""
