"""factgrid: dense daily fact tables on Spark.

The library turns a product dimension and a stream of sales transactions into
a dense daily fact (one row per product per day, zero-sale days included),
checks it with quality rules, and publishes it into a day-partitioned table
with idempotent partition replacement, catch-up, retries and restatement of
late or changed data.

Layout:
  functions/  column expressions (UTC days, day windows, raw-text rules)
  sources/    table readers and declared schemas
  operators/  DataFrame -> DataFrame building blocks
  sinks/      partitioned Parquet writers
  plans/      the jobs: each reads a table folder and returns a DataFrame
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
