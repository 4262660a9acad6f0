"""Readers and writers for logs, games, deck records and serving tables."""
