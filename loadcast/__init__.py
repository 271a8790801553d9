"""loadcast: Spark-native preparation and forecasting of many hourly time series.

The library is a set of ``DataFrame -> DataFrame`` operators over a panel of
``(series key, time, value)`` rows, plus jobs that read raw tables from a
folder, run those operators and write their results.

Layout:

* ``loadcast.sources``   -- declared schemas, readers and sinks
* ``loadcast.functions`` -- column expressions (parsing, calendar, statistics)
* ``loadcast.operators`` -- panel, enrichment, windows, quality, selection,
  backtesting, learners, forecasting and dashboard operators
* ``loadcast.plans``     -- jobs of ``(spark, source_dir)`` that compose them
* ``loadcast.streaming`` -- incremental and streaming upkeep of the panel
"""

__version__ = "0.2.0"
