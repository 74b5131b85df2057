"""Purchasing: the purchase plan and its history, supplier performance and replenishment."""
