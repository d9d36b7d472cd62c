"""Warehouse table definitions, expressed as DataFrame transformations."""
