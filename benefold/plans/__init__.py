"""Query plans for the benefits domain, grouped by subject area.

Each module has two kinds of function. Transformations take DataFrames and return a DataFrame. Jobs
take `(spark, data_dir)`, read the input directory, publish any output tables, and return their
result. A `.sql` file next to a module holds the equivalent DuckDB query; the tests compare the two.
"""
