"""Data quality checks on the raw tables: validity, timeliness, consistency and channel policy coverage."""
