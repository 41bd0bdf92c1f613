"""DataFrame transformations for the bronze, silver and gold layers."""
