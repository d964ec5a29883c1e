"""Batch jobs over a directory of tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write files accept an ``output_dir``, which defaults to a new directory in shared
storage. The ``*_sql`` modules provide independent reference implementations in DuckDB SQL.
"""
