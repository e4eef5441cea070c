"""End-to-end jobs over the league and web-log tables.

Each job is a function of (spark, base) where ``base`` is the folder holding
the tables as ``<name>.parquet``; it returns a DataFrame. Jobs that maintain
tables store them under the session's checkpoint directory and return what
they read back. Where a job's result can be stated in SQL, a DuckDB
reference query sits beside it as a module constant ending in ``_SQL``.
"""
