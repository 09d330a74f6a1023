"""Readers for tables, CSV exports and JSON snapshots, and the writer for published tables."""
