"""outbreak_lens: Spark-native analytics for outbreak surveillance counts reported by place.

The package stages raw surveillance tables as typed, cleaned Parquet and computes
mortality, infection, recovery, trend, regional, data-quality and streaming reports as
lazy DataFrame functions.  Layout:

- ``functions``  column expressions (safe ratios, rounding, calendar helpers)
- ``operators``  reusable DataFrame operators (top-k, trailing means, salting, upserts, sketches)
- ``sources``    raw table specs, staging, feed-file parsing and partitioned layouts
- ``plans``      the reports themselves, one module per subject, plus the publishing jobs
- ``streaming``  Structured Streaming ingests with durable checkpoints
- ``reports``    one runnable function per report, taking ``(spark, raw_root)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "reports"]
