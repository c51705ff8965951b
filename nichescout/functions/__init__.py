"""Shared column expressions for numbers, timestamps and loosely typed JSON."""
