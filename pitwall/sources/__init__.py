"""Sources and sinks: landed responses, the raw zone, Parquet, the catalog and JDBC."""
