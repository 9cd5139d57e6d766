"""Declared schemas, readers for the five raw logs, and the file and serving-table sinks."""
