"""Writers for report tables stored as partitioned Parquet."""
