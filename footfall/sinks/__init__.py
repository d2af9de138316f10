"""Output sinks: restart-safe Parquet tables, the warehouse, SQL databases and messages."""
