"""Readers that parse tables, files, pages and responses into typed rows."""
