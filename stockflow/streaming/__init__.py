"""Streaming jobs that incrementally update stored tables. Every job can restart without data loss or duplicates."""
