"""Named jobs.  Each takes ``(spark, tables_dir)`` and returns one result DataFrame.

Jobs that produce a table for other systems also write it (under ``out_dir`` or the
session's output root, see ``reelstats.session``) and return the stored table.
SQL constants beside some jobs state the same result in plain SQL over the input tables;
the test suite runs them in DuckDB to check the Spark plans.
"""
