"""Reading sources (Parquet, JDBC, attachment files) and the monitor's state store."""
