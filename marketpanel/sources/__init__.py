"""Sources and sinks: Parquet tables, CSV deliveries, the warehouse and relational databases."""
