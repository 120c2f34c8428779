"""Readers and writers for snapshots, export files, databases, CSV and stored tables."""
