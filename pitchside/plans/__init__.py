"""Named queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Queries that load or publish data run the production job on an isolated copy of the store, under
`spark.checkpoint.dir`, and return the job's output. The data folder is never modified.

`sql/` holds a DuckDB reference definition of each deterministic query. Tests compare the results.
"""
