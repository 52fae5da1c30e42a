"""Readers and writers for CSV files, source feeds, catalog tables and the warehouse."""
