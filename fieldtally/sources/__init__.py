"""Readers for the input tables, CSV exports and landed files."""
