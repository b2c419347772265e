"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that depend on stored tables or a streaming job run the actual job in a new temporary directory
and return its output. Each module has a ``<module>_sql`` counterpart that computes the same results in
DuckDB SQL, and the tests compare the two.
"""
