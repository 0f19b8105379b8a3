"""Vehicle-telemetry analytics on Spark.

The package replays simulator trajectories as a keyless message stream, ingests
that stream with Structured Streaming into two stored tables (decoded
observations and per-batch link statistics), and answers traffic questions
over any period: emptiest, busiest, fastest and slowest link, longest and
shortest route.

Layout:

* ``functions``  column expressions: payload decode/encode, time arithmetic,
  report sentences.
* ``operators``  DataFrame -> DataFrame building blocks: filters, link
  statistics, vehicle spans and route lengths, rankings, replay rules,
  global row numbering.
* ``sources``    table readers, the trajectory CSV export, the message bus
  (Kafka or a Parquet message folder) and the two-table store.
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns
  a DataFrame.
* ``streaming``  the streaming jobs: ingest, raw tail, windowed statistics and
  the continuously refreshed report.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
