"""touchline: football analytics and player valuation on Apache Spark.

The package turns raw match, transfer and valuation tables into league
standings, player leaderboards and transfer-market reports, links season
statistics to market values across providers that share no ids, and trains a
Spark MLlib random forest to rank under- and overvalued players.

Layout:

* ``sources``   reading tables by declared schema, raw CSV ingest, sinks
* ``functions`` column expressions (seasons, name folding, safe arithmetic)
* ``operators`` reusable DataFrame operators (latest row per key, top-k,
  size-checked broadcast, semi joins, audits)
* ``plans``     the reports and jobs built from them
* ``streaming`` Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
