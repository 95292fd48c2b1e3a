"""Writers for day- and month-partitioned Parquet fact tables."""
