"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job use a dedicated store under `spark.checkpoint.dir` and return the job's stored output.
Input tables are never modified. Each module has a `<module>_sql.py` counterpart with the equivalent DuckDB SQL.
"""
