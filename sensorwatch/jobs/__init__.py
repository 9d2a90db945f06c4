"""Ready-made jobs over a folder of the system's tables.

Each job is a function ``(spark, folder) -> DataFrame``: it reads the tables it
needs from ``folder``, runs the operators, writes what the job is meant to
persist under a fresh folder in the session's checkpoint root, and returns the
result as a DataFrame.  Where a job has a DuckDB statement of its result, the
statement sits beside it as a module constant ending in ``_SQL``.
"""
