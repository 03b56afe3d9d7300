"""Data sources and sinks: schemas, date-partitioned tables, upsert tables, CSV files and JSON requests."""
