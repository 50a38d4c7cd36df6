"""The billing reports and maintenance jobs.

Each module holds plain functions from :class:`meterwise.sources.tables.Tables`
(or DataFrames) to DataFrames, plus ``*_job(spark, root)`` functions that read a
warehouse folder and run the job with the standard parameters of
:mod:`meterwise.plans.params`.  Where a report's result can be stated in SQL,
the module also keeps that SQL (DuckDB dialect, over views named after the
tables) as a constant; the tests compare the DataFrame job with it.
"""
