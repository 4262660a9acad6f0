"""Structured Streaming jobs that incrementally update tables from incoming reports and games."""
