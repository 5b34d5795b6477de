"""Named query entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write also take an output directory and a run time; the output defaults to a new directory under
the shared checkpoint directory. Each module has a companion `_sql` module with DuckDB reference queries, which
the tests use to verify the results.
"""
