"""Readers and writers for raw tables, delimited extracts and exports, and versioned tables."""
