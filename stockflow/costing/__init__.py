"""Inventory valuation and cost of goods sold: FIFO, moving average and last purchase price."""
