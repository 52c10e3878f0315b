"""faultline: find and explain failures in AI-agent traces with Spark.

Span events (agent runs, model calls and tool calls) are read from tables or
streams, validated, deduplicated, enriched and fingerprinted, then reported as
run summaries, error groups, health statistics and threshold alerts.

Layout:

* ``faultline.functions``  column expressions (JSON, message templates,
  fingerprints, exact rounding, number formatting).
* ``faultline.sources``    declared-schema readers and the day-partitioned
  span table.
* ``faultline.operators``  DataFrame-in, DataFrame-out operators.
* ``faultline.plans``      whole jobs over a folder of input tables.
* ``faultline.streaming``  Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
