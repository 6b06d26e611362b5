"""quayside: a retail data-lake toolkit built on Spark DataFrames.

The package lands raw CSV and JSON files in date-partitioned zones, profiles
them, checks data quality and quarantines failing rows, builds a star schema
with refreshable revenue summaries, and serves governed (column-hidden or
masked) reads per user.  Everything runs as Spark jobs: DataFrame and SQL
operators, file sources and sinks, and Structured Streaming for incremental
runs.

Subpackages
-----------
functions  column expressions (money sums, timestamp parsing, labels)
operators  DataFrame-in, DataFrame-out building blocks
sources    readers, writers, landing and catalog registration
plans      batch jobs and report queries composed from operators
streaming  incremental (file-stream) jobs with checkpoints
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
