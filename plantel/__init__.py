"""plantel: football squad analytics on Spark.

The package turns stored crawl pages into typed player records, keeps a
player / club / season star schema with keyed merges, derives sporting and
financial metrics per fact row, and fits a random-forest market-value model.
Every step is a DataFrame -> DataFrame function so that Catalyst plans the
whole job; Python runs on executors only to read HTML.

Sub-packages:

* ``sources``   - table readers with declared schemas and the crawl's fetch index.
* ``functions`` - column expressions (money, counts, dates, rounding, HTML class test).
* ``operators`` - reusable DataFrame operators (extraction, records, merges,
  metrics, valuation).
* ``plans``     - named jobs of ``(spark, data_dir)`` that read the tables and
  return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
