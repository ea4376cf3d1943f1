"""fareflow: airfare collection analytics on Spark.

The library plans which routes still need prices, turns stored search pages
and price readings into fare rows, loads them into the fare fact without
duplicating load keys (in batch or with Structured Streaming), and reports
average fares and high-price "blackout" periods per airline, route and cabin.

Layout:

* ``schemas``     declared schemas, column orders and loader constants
* ``session``     session defaults and the shared work folder
* ``sources``     table, CSV, JDBC and export readers and writers
* ``functions``   column expressions (prices, dates, URLs, page fields)
* ``operators``   DataFrame-to-DataFrame building blocks
* ``plans``       queries and jobs bound to a folder of tables
* ``streaming``   Structured Streaming versions of the load and the insights
"""

__all__ = ["schemas", "session"]
