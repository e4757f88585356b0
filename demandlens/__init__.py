"""demandlens: weekly retail demand analytics on Spark.

The package joins a weekly store x department sales export with store-week
context and a store dimension, validates the merged table and computes
distribution, trend, seasonality, uplift and volatility-segmentation tables.
Every operator is a lazy ``DataFrame -> DataFrame`` function; nothing pulls
fact rows to the driver.

Layout:

* ``sources``   - declared schemas, readers (Parquet or CSV, bound by column
  name) and the Parquet writer.
* ``functions`` - column expressions: day-first dates, numeric text, signed
  log, safe ratios, tier labels.
* ``operators`` - reusable DataFrame operators: preparation, quality checks,
  distributed exact quantiles, statistics, histograms, box plots, time-series
  windows and segmentation.
* ``plans``     - the named analyses, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental ingestion and running weekly totals.
"""

__version__ = "0.1.0"
