"""ordersight: order-line analytics built from Spark DataFrame and SQL operations.

The package lands order messages from a broker (or files standing in for one),
parses and cleans them into one typed sales table, and computes sales reports
over it: revenue, product and category demand, payment outcomes, customers,
websites and trends over time, with single-file CSV export for charting tools.

Layout:

* ``ordersight.schema``     -- the order-line schema and column lists
* ``ordersight.functions``  -- column expressions (paid filter, money, lenient casts, clock parsing)
* ``ordersight.sources``    -- table readers, CSV scans and sinks, broker record decoding
* ``ordersight.operators``  -- reusable DataFrame operators (parsing, cleaning, ranking, baskets, upsert)
* ``ordersight.plans``      -- the reports and analyses, as functions DataFrame -> DataFrame
* ``ordersight.streaming``  -- Structured Streaming jobs (landing, cleaning, running totals, dedupe)
* ``ordersight.jobs``       -- ready-to-run jobs taking ``(spark, tables_dir)``
"""

