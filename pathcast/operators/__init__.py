"""Relational helpers: null-safe joins, tagged unions, size-checked broadcasts."""
