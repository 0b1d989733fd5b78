"""Data sources and storage: feeds, data lake zones, day-partitioned tables and the warehouse."""
