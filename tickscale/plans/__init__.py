"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir` unless `output_dir` is
given. Where a query can be expressed in SQL, `sql/<query>.sql` is its DuckDB reference version.
"""
