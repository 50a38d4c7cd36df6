"""meterwise: billing analytics for electricity, water and gas accounts on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - table schemas, typed loading, the table store and sinks;
* ``functions`` - shared column expressions (status spellings, date bounds, formats);
* ``operators`` - reusable distributed building blocks (exact global rank, latest
  value per key, chunked previous-row lookup, connected components, band pricing);
* ``plans``     - the reports and maintenance jobs themselves;
* ``streaming`` - the continuous variants of intake and revenue jobs.

Every job returns a lazy DataFrame; callers decide when to write or collect.
"""

__version__ = "0.1.0"
