"""Readers for tables, literal values, and incoming CSV and JSON files."""
