"""Batch jobs, organised by domain.

In each package, `jobs` contains the entry points, which take a SparkSession and the input location
and return a DataFrame. The other modules contain the DataFrame transformations. The `.sql` files
are independent DuckDB reference implementations used by the tests.
"""
