"""churnlens: churn-risk analytics for a subscription service on Apache Spark.

The library turns subscriber snapshots, delimited export drops, a wide-column
profile store, web-form risk submissions, the risk-message topic and the
serving request log into DataFrames.  Every job is declared with the
DataFrame API so Catalyst prunes columns, pushes filters into the Parquet
scan and picks join strategies.

Layout:

- ``functions``  Column builders: expiry days, tiers, text parsing, JSON
  message encode/decode, cell text codecs.
- ``sources``    Table loading, the positional delimited-text reader and the
  message-topic source and sink.
- ``operators``  DataFrame-to-DataFrame building blocks (analysis view, tier
  summaries, latest view, profile store, lookups, sketches, churn model).
- ``plans``      Multi-step jobs that write intermediate tables (batch layer
  rebuild, profile reload chain) and the size-checked join helpers.
- ``streaming``  Structured Streaming jobs (speed layer, audit tap, live
  totals, streamed request answers and submission publishing).
- ``jobs``       One callable per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
