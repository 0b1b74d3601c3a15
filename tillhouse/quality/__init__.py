"""Data quality checks for the source feeds and the sales included in the marts."""
