"""loadwright: table loads and summary maintenance on Apache Spark.

The package ingests raw survey, session, forecast, name-list and spreadsheet
data, cleans it, loads it into tables by full refresh, rebuild-and-swap, keyed
upsert or latest-record-wins merge behind row-count gates, and maintains the
analytics built on top (daily Net Promoter Score, channel attribution, forecast
monitoring).

Layout:

* ``sources``   readers for Parquet tables, HTTP payloads, delimited text,
                JSON forecasts, spreadsheet grids, staged CSV and JDBC.
* ``functions`` column expressions (score classes, cleaning, dates, order keys).
* ``operators`` load strategies, the stage-check-swap publish step and gates.
* ``plans``     the jobs themselves, one function per report or load.
* ``streaming`` Structured Streaming versions of the recurring merges.
"""

__version__ = "0.1.0"
