"""Sales and revenue analysis."""
