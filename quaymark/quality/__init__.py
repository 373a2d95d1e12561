"""Data quality checks for the raw data before cleaning and the star schema after it is built."""
