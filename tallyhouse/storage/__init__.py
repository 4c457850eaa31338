"""Storage layer: file exports, scratch tables and versioned Parquet tables."""
