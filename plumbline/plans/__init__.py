"""Reports on the lender's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame without writing output.

Each module has a matching ``<module>_sql.py`` with reference DuckDB SQL queries that the tests compare against.
"""
