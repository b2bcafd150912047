"""Readers for the shop tables, text extracts and databases, and writers."""
