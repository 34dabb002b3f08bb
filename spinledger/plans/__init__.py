"""Built-in jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs are grouped into one subpackage per domain. Jobs that write output use a new directory under
`spark.checkpoint.dir` and return the data read back from it; the data directory is never modified.
A `.sql` file next to a job defines its expected result in DuckDB SQL, which the tests verify.
"""
