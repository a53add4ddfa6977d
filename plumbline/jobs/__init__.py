"""Batch jobs that persist results. Each takes ``(spark, data_dir, output_dir=None)`` and returns its main result.

Rerunning a job with the same ``output_dir`` is always safe. If it is omitted, the job writes to a new directory under
``spark.checkpoint.dir``. The individual job steps take DataFrames and a ``ModelSpec``, and work for any model. Each
module has a companion ``<module>_sql.py`` with the DuckDB reference queries that the tests compare against.
"""
