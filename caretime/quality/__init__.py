"""Data quality checks and reports of the records that fail them."""
