"""Register shared fixtures so that all test directories use the same Spark session."""

pytest_plugins = ["tests.fixtures"]
