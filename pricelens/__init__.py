"""Pricing analytics on Spark.

Lazy ``DataFrame -> DataFrame`` building blocks for a retail pricing team:
profile invoice lines, report revenue and price patterns, build a weekly
demand panel, fit per-product demand models in parallel to estimate price
elasticity, and recommend revenue-maximising prices under per-category limits.

Sub-packages:

* ``functions`` - column expressions (product keys, calendars, rounding, draws)
* ``sources``   - declared schemas, readers, guarded writers, storage folders
* ``operators`` - the DataFrame transformations
* ``plans``     - end-to-end jobs over a folder of tables
* ``streaming`` - Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
