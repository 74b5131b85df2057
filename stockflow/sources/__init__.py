"""Data sources: the merchant's raw tables, SQL files with typed parameters, and report files sent by shops."""
