"""Built-in queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that persist their result also take ``out``, the root of a store where any previous result
is overwritten. It defaults to a temporary directory that exists for the application's lifetime.

The ``.sql`` files next to the queries are their DuckDB equivalents, and the tests compare the two.
"""
