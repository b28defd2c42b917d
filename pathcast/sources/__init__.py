"""Readers for the landed tables and the .xlsx folder decoder."""
