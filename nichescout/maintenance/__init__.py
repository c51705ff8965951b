"""Profiling, auditing, exporting and migrating the stored tables."""
