"""Jobs: each function takes (spark, root) where root holds the raw tables, and returns a DataFrame.

A job may have a DuckDB statement of the same name beside it (``<name>.sql``) that
states the same result over the raw tables; tests compare the two.
"""
