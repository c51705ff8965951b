"""Market reports by tag, price, release year and studio."""
