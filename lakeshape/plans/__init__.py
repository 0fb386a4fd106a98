"""Jobs, organized by subject area.

A job takes a SparkSession and ``source``, which is a directory of Parquet tables or ``database:NAME``, and
returns a DataFrame. Jobs that write also take ``lake``, the output root directory. A ``.sql`` file
named after a job specifies its result in plain SQL.
"""
