"""shoprank: popularity ranking of products, brands and categories from shop clickstream logs.

The package turns raw view, wishlist, cart and order logs into per-key signals,
learns with Spark MLlib how strongly each signal predicts purchases, and ranks keys by a
weighted mean of the scaled signals. Every step is a Spark DataFrame or MLlib job, so the
work is partitioned and shuffled by Spark and grows with the cluster.

Layout:

- ``sources``: declared schemas, log readers and the CSV / serving-table sinks.
- ``functions``: column expressions (event-time parsing, recency weights, payload rewrite).
- ``operators``: DataFrame-to-DataFrame steps (order lines, signals, scaling, scoring, models).
- ``plans``: whole jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
