"""Data quality checks on the delivered files, the bronze table and the customer tables."""
