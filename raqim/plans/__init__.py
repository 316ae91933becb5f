"""Named queries over a data folder and the batch jobs with their entry points.

Each query function takes ``(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.  Queries that must leave a table
behind write it under the session's shared folder (``spark.checkpoint.dir``) and
return the table read back.  Where plain SQL can state a query's result, the SQL
sits beside the query as a ``*_SQL`` constant, written for DuckDB over the same
tables registered as views under their names.
"""
