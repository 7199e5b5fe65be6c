"""Readers and writers for tables, CSV extracts and deliveries, score files and versioned tables."""
