"""Relationships between SKUs: supersession chains and multi-level bills of materials for kits."""
