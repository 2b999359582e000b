"""Readers: landed tables, raw topic messages, catalog exports and databases."""
