"""Find market opportunities in a game catalogue with Spark."""

__version__ = "0.1.0"
