"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the named tables there and returns a DataFrame.

Jobs that must persist something (clean tables, models, index snapshots)
write below the session's shared checkpoint folder (see :mod:`ludex.session`).
Where SQL can state a job's result, the SQL sits beside the job as a
constant; it runs on DuckDB over the same tables and serves as a check.
"""
