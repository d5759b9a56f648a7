"""Currency and crypto rate data on Apache Spark: provider feeds, rate tables, quality checks and market analytics."""
