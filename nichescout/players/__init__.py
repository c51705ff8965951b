"""Player counts and prices over time."""
