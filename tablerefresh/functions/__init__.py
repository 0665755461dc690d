"""Column-level functions: names, the refresh stamp and value conversions."""
