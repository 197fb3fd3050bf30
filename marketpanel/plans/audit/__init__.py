"""Data quality checks on the load, feeds and prices. They report issues without modifying data."""
