"""Readers and writers for input tables, fetch logs, delivered files, stores and reports."""
