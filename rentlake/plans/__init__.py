"""Jobs: each reads the stored tables from a folder and composes operators.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults and returns a lazy DataFrame (jobs that write tables return
the written table read back).
"""
