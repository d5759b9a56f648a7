"""Data sources and sinks: landed tables, topics, the raw table, Parquet tables and databases."""
