"""Sources: declared-schema table readers, Parquet footer scans, event logs."""
