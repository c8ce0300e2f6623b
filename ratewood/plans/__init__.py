"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries write to a new path under the
shared checkpoint directory; call the job in `ratewood.jobs` directly to choose the location.
Where a query can be expressed in SQL, the matching ``_sql`` module holds its DuckDB equivalent.
"""
