"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``. Where
a query's result can be stated in plain SQL, the SQL sits beside it as a
constant named ``<QUERY>_SQL``, written for DuckDB over the same tables; the
test suite compares the two.
"""
