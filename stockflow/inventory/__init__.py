"""Inventory reports: book stock, stock by channel and physical counts."""
