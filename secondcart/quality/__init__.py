"""Data quality checks for the source tables, and product catalog maintenance."""
