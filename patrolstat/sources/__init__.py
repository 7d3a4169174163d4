"""Sources: Parquet tables, CSV files and tables of raw CSV lines."""
