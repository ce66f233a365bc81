"""Whole jobs over a folder of input tables.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the
tables it needs from ``data_dir``, runs its operators, writes whatever the
job writes under the session's shared work folder, and returns the result
table.  Where a job's result can be stated in SQL, the SQL sits beside the
job as a constant named for what it computes; the tests run it in DuckDB
over the same tables and compare.
"""
