"""deskmetrics: service-desk and telecom-billing analytics on Apache Spark.

The library turns a ticket activity log into resolution metrics (time to
completion overall, by source, by department and by week, and the share of
tickets completed), compares each month's charges per revenue category with
the same month a year earlier, and forecasts monthly bill totals with a
seasonal ARIMA model fitted to every series in parallel.

Every operator is a function from DataFrames to DataFrames; nothing is
collected to the driver.  Sub-packages:

* ``sources``   reading and checking the input tables, lake ingestion
* ``functions`` column expressions shared by the operators
* ``operators`` relational building blocks (filters, joins, rollups)
* ``plans``     the named reports, each a function ``(spark, root, **params)``
* ``streaming`` incremental versions of the reports over streams and batches
"""

__version__ = "0.1.0"
