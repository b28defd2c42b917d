"""Column expressions for reading cells and for model arithmetic."""
