"""Where rows come from and where they go: declared schemas, CSV exports and Parquet tables."""
