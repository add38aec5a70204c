"""Operators Spark has no single primitive for, built from DataFrame operations."""
