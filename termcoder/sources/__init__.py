"""Scans and sinks for tables and text files."""
