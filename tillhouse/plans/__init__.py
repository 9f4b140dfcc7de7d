"""Batch jobs, one module per subject area.

Each job takes a SparkSession and `data_dir`, the store containing its input tables, and returns a DataFrame. Jobs that
publish output also take `store_dir`; if it is omitted, they publish to a temporary store that lasts for the lifetime
of the application. To update a warehouse in place, pass its directory as both arguments.

Each module has a matching `*_sql.py` with a DuckDB SQL reference implementation that the tests compare against.
"""
