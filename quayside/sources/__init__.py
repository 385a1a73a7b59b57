"""Data sources and sinks: Parquet tables, landing files, archives, databases and the table store."""
