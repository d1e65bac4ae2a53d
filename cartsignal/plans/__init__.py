"""End-to-end jobs.

Each job takes ``(spark, folder)`` where ``folder`` holds the shop tables as
Parquet files (``shop_actions``, ``shop_users``, ``shop_products``,
``item_reviews``), applies the library's operators with the shop's standard
parameters (training cutoff 2016-04-09, scoring cutoff 2016-04-16, target
category 8, five-day label horizon) and returns a DataFrame.  Where a job's result
can be stated in SQL, a ``<job>.sql`` file beside the job module states it
directly over the four tables; the test suite runs that SQL in DuckDB and compares.
"""
